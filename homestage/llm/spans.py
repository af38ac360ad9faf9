"""Merge word or byte spans and remove them from documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, struct

from homestage.functions.columns import quoted
from homestage.llm.arrays import changes, counts_to_offsets
from homestage.llm.texts import make_batch_builder

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start int, end int>>"


def merge_spans_locally(spans: DataFrame) -> DataFrame:
    """Merge overlapping ``(doc_id, start, end)`` rows within each Arrow batch, avoiding a shuffle."""
    schema = "doc_id bigint, start int, end int"
    build_batch = make_batch_builder(schema)

    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_ids, starts, ends = (column.to_numpy() for column in batch.columns)
        group_starts = np.flatnonzero(changes(doc_ids) | (starts > np.roll(ends, 1)))
        return build_batch(
            (
                doc_ids[group_starts],
                starts[group_starts],
                np.maximum.reduceat(ends, group_starts),
            )
        )

    return spans.select("doc_id", "start", "end").mapInArrow(
        lambda batches: map(merge_batch, batches), schema
    )


def spans_by_document(spans: DataFrame) -> DataFrame:
    """Group ``(doc_id, start, end)`` rows into a ``spans`` array. A document has at most one span per text position."""
    return spans.groupBy("doc_id").agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def merged(spans: Iterable[Span], length: int) -> list[Span]:
    """Merge overlapping or adjacent spans, clipping them to ``length``."""
    merged_spans: list[Span] = []
    for start, end in sorted(spans):
        end = min(end, length)
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], max(merged_spans[-1][1], end))
        elif start < end:
            merged_spans.append((start, end))
    return merged_spans


def between(sequence: Sequence, merged_spans: list[Span]) -> list[Sequence]:
    """Return the slices of ``sequence`` before, between and after the spans."""
    boundaries = [
        0,
        *(boundary for span in merged_spans for boundary in span),
        len(sequence),
    ]
    return [
        sequence[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def remove_spans(
    documents: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[bytes, Iterable[Span]], tuple],
    schema: str,
) -> DataFrame:
    """Apply ``remove_fn`` to each document's text and spans, and add the result as the columns in ``schema``.

    These replace any existing columns with the same name. The first is the new ``text``; ``remove_fn`` returns None
    for it to keep the original text.
    """
    build_batch = make_batch_builder(schema)

    @arrow_udf(f"struct<{schema}>")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
        offsets = counts_to_offsets(
            span_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        results = [
            remove_fn(
                text.as_py() or b"", zip(starts[lo:hi].tolist(), ends[lo:hi].tolist())
            )
            for text, lo, hi in zip(texts.cast(pa.large_binary()), offsets, offsets[1:])
        ]
        return build_batch(list(zip(*results))).to_struct_array()

    df = documents.select(col("doc_id").cast("bigint"), struct("*").alias("old")).join(
        spans, "doc_id", "left"
    )
    df = df.select(
        "old", remove_spans_udf(col("old.text").cast("string"), "spans").alias("new")
    )
    columns = {name.lower(): col(f"old.{quoted(name)}") for name in documents.columns}
    columns |= {name: col(f"new.{name}") for name in df.schema["new"].dataType.names}
    columns["text"] = coalesce("new.text", "old.text").alias("text")
    return df.select(*columns.values())
