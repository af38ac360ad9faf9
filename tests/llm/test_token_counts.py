"""Test token counting and check histogram statistics against the raw lengths."""

import base64
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from homestage.llm import token_counts
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support.frames import (
    frame,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)


def test_encoded_lengths_with_byte_vocabulary_and_one_merge(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"ab"]
    (tmp_path / "ranks").write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    actual = dict(
        collect_sorted_tuples(
            token_counts.encoded_lengths(
                make_corpus(spark, texts), str(tmp_path / "ranks")
            )
        )
    )
    assert actual == {
        n: len((text or "").encode().replace(b"ab", b"_"))
        for n, text in enumerate(texts)
    }


def test_token_counts_are_exact_for_very_long_texts():
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"ab",
        b"  ",
        b" ab",
        b"b ",
        b" \x1c",
        b"\x1c ",
    ]
    count_tokens = token_counts.token_counter({t: n for n, t in enumerate(tokens)})
    line = "ab  ab's \x1c \x85 é 12   ab\n"
    assert count_tokens(line * 30_000) == 30_000 * count_tokens(line)
    assert count_tokens(" " * 2_000_001 + "ab") == 1_000_001


def test_histogram_totals_quantiles_and_truncation_report(spark, tiny_hot_groups):
    lengths = np.array(
        [0, 0, 10**6, *random.Random(0).choices(range(0, 400, 3), k=997)]
    )
    histogram_df = token_counts.length_histogram(
        frame(spark, "n_tokens bigint", [(int(n),) for n in lengths])
    )
    for row in collect_dicts(histogram_df):
        assert row["documents"] == (lengths == row["n_tokens"]).sum()
        assert row["truncated_tokens"] == np.minimum(lengths, row["n_tokens"]).sum()
        assert (row["total_documents"], row["total_tokens"]) == (1000, lengths.sum())

    probabilities = [0, 0.25, 0.5, 0.9375, 1]
    limits = [0, 3, 100, 5000, 10**7]
    quantiles = dict(
        collect_sorted_tuples(
            token_counts.length_quantiles(histogram_df, probabilities)
        )
    )
    assert quantiles == {
        p: np.quantile(lengths, p, method="inverted_cdf") for p in probabilities
    }
    report = sorted(
        collect_sorted_tuples(token_counts.truncation_report(histogram_df, limits))
    )
    assert report == [
        (limit, (lengths > limit).sum(), np.minimum(lengths, limit).sum())
        for limit in limits
    ]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files"
)
def test_token_length_histogram_matches_huggingface_tokenizers(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = [row["text"] for row in read_table_rows(corpus_dir, "documents")]
    expected = Counter(
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    )
    assert (
        dict(
            collect_sorted_tuples(
                token_counts.token_length_histogram(spark, corpus_dir),
                "n_tokens",
                "documents",
            )
        )
        == expected
    )
