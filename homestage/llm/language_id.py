"""Language identification using one interpolated Kneser-Ney character n-gram model per language.

Spark counts character 4-grams over the labelled text and derives the lower-order counts and discounts from them (Chen
and Goodman, "An empirical study of smoothing techniques for language modeling"). Each text is assigned the language
with the lowest cross-entropy in bits per character. Held-out labelled documents are used to calibrate the confidence
score and the cross-entropy threshold above which a text is rejected as matching no known language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    percentile_approx,
    shiftrightunsigned,
    xxhash64,
)

from homestage.llm.arrays import (
    find,
    mix64,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)
from homestage.llm.corpus import (
    Store,
    broadcast,
    select_id_and_text,
    in_fold,
    read_documents,
    scratch_tables,
)
from homestage.llm.texts import to_list_array, map_chunks
from homestage.operators.joins import union_all

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# N-grams are packed into 64 bits, last character in the low bits. Symbols are nonzero, so orders never collide.
_ORDER, _BITS = 4, 16
_GAP, _START = 1, 2
_CHUNK_BYTES = 1 << 21
_TEMPERATURES = 2.0 ** np.arange(-3, 7)
# Minimum number of documents a language needs before 10% of them are held out for calibration.
_LEAST_TO_CALIBRATE = 100


def _char_to_symbol(char: str) -> int:
    """Map letters and marks to code points, others to ``_GAP``. Values over 16 bits wrap into the surrogate range."""
    if unicodedata.category(char)[0] not in "LM":
        return _GAP
    return ord(char) if ord(char) < 1 << _BITS else 0xD800 + ord(char) % 0x800


def character_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased n-grams ending at each letter and after each word, with per-text offsets.

    Texts without letters produce no n-grams.
    """
    texts = [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.large_binary()).to_pylist()
    ]
    texts = [
        f"{text.lower()} " if any(map(str.isalpha, text)) else "" for text in texts
    ]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    symbol_table = np.bincount(code_points).astype(bool).astype(np.uint16)
    symbol_table[symbol_table > 0] = [
        _char_to_symbol(chr(code_point)) for code_point in np.flatnonzero(symbol_table)
    ]
    symbols = symbol_table.take(code_points)
    keep_mask = (symbols != _GAP) | (np.roll(symbols, 1) != _GAP)
    counts = segment_sums(keep_mask, counts_to_offsets([len(text) for text in texts]))
    offsets = counts_to_offsets(counts)
    padded = np.insert(
        symbols[keep_mask], np.repeat(offsets[:-1], _ORDER - 1), _START
    ).astype(">u2")
    all_grams = np.ndarray(max(len(padded) - _ORDER + 1, 0), ">u8", padded, strides=2)
    return (
        all_grams[
            concat_ranges(offsets[:-1] + (_ORDER - 1) * np.arange(len(texts)), counts)
        ].astype(np.uint64),
        offsets,
    )


@dataclass(frozen=True)
class KneserNey:
    """Sorted n-gram hashes with their discounted probabilities, and sorted context hashes with backoff weights."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, discounted_probs: np.ndarray) -> KneserNey:
        """Build a model. Each context's remaining probability mass becomes its backoff weight, so pruning is safe."""
        sort_order = np.argsort(mix64(grams))
        grams = grams[sort_order]
        discounted_probs = discounted_probs[sort_order]
        contexts, context_indices = np.unique(
            mix64(grams >> np.uint64(_BITS)), return_inverse=True
        )
        return cls(
            mix64(grams),
            discounted_probs,
            contexts,
            1 - np.bincount(context_indices, discounted_probs),
        )

    def probabilities(
        self, grams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(last character | context) for n-grams of one order, interpolated with the next lower order."""
        interpolated = lower_order_probs.copy()
        found, positions = find(self.contexts, mix64(grams >> np.uint64(_BITS)))
        interpolated[found] *= self.backoffs[positions]
        found, positions = find(self.grams, mix64(grams))
        interpolated[found] += self.shares[positions]
        return interpolated


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, each with its median cross-entropy (``usual``) and the rejection margin above it."""

    languages: list[str]
    models: list[KneserNey]
    usual: np.ndarray
    margins: np.ndarray
    temperature: float = 1.0

    def cross_entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts, languages) matrix of cross-entropies in bits per character, and the text lengths."""
        grams, offsets = character_grams(column)
        levels = []
        for order in range(_ORDER, 0, -1):
            encoded = pa.array(
                grams & np.uint64((1 << _BITS * order) - 1)
            ).dictionary_encode()
            grams = encoded.dictionary.to_numpy()
            levels.append((grams, encoded.indices.to_numpy().astype(np.intp)))
        bits = np.zeros((len(column), len(self.models)))
        for i, model in enumerate(self.models):
            probs = np.full(len(grams), 2.0**-_BITS)
            for unique_grams, codes in reversed(levels[1:]):
                probs = model.probabilities(unique_grams, probs)[codes]
            unique_grams, codes = levels[0]
            bits[:, i] = -segment_sums(
                np.log2(model.probabilities(unique_grams, probs))[codes], offsets, float
            )
        lengths = np.diff(offsets)
        return bits / np.maximum(lengths, 1)[:, None], lengths


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    logits = -entropies * np.sqrt(lengths)[:, None] / temperature
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _entropy_deviation_scale(lengths: np.ndarray) -> np.ndarray:
    """Return the expected cross-entropy deviation at each text length, relative to a very long text."""
    return np.sqrt(1 + 1000 / np.maximum(lengths, 1))


def _count_grams(chunk: pa.RecordBatch) -> Sequence:
    encoded = chunk["lang"].dictionary_encode()
    texts_by_lang = (
        chunk["text"].filter(encoded.indices.to_numpy() == i)
        for i in range(len(encoded.dictionary))
    )
    grams, counts = zip(
        *(
            np.unique(character_grams(texts)[0], return_counts=True)
            for texts in texts_by_lang
        )
    )
    languages = encoded.dictionary.take(
        np.repeat(np.arange(len(grams)), [len(lang_grams) for lang_grams in grams])
    )
    return languages, np.concatenate(grams).view(np.int64), np.concatenate(counts)


def _discounted_shares(labelled: DataFrame, max_grams: int, store: Store) -> pa.Table:
    """Compute the discounted probability (``share``) per ``lang`` and ``gram``.

    Only the top ``max_grams`` n-grams are kept, ranked by relative frequency within their language and order.
    """
    chunk_counts = map_chunks(
        labelled, _count_grams, "lang string, gram bigint, n bigint", _CHUNK_BYTES
    )
    levels = [
        store(
            chunk_counts.groupBy("lang", "gram").agg(
                F.sum("n").alias("n"), lit(_ORDER).alias("order")
            )
        )
    ]
    for order in range(_ORDER - 1, 0, -1):
        by_suffix = levels[-1].groupBy(
            "lang", col("gram").bitwiseAND((1 << _BITS * order) - 1).alias("gram")
        )
        levels.append(by_suffix.agg(F.count("*").alias("n"), lit(order).alias("order")))
    counts = store(union_all(levels))
    discount = "least(greatest(try_divide(count_if(n = 1), count_if(n = 1) + 2 * count_if(n = 2)), 0.1D), 0.9D)"
    order_stats = counts.groupBy("lang", "order").agg(
        expr(discount).alias("discount"), F.sum("n").alias("all")
    )
    # The window partitions and broadcast are bounded: at most 2**16 rows per context, and four orders per language.
    context_total = F.sum("n").over(
        Window.partitionBy("lang", shiftrightunsigned("gram", _BITS))
    )
    discounted_prob = expr("n - discount") / context_total
    gram_probs = counts.join(F.broadcast(order_stats), ["lang", "order"]).withColumn(
        "share", discounted_prob
    )
    top_grams = gram_probs.orderBy(
        (col("n") / col("all")).desc(), "lang", "gram"
    ).limit(max_grams)
    return top_grams.select("lang", "gram", "share").toArrow()


def _calibrate(
    models: LanguageModels, labelled: DataFrame, rejection_rate: float, store: Store
) -> LanguageModels:
    models_bc = broadcast(labelled.sparkSession, models)

    def evaluate_chunk(chunk: pa.RecordBatch) -> Sequence:
        entropies, lengths = models_bc.value.cross_entropies(chunk["text"])
        labels = np.array(
            [
                models_bc.value.languages.index(language)
                for language in chunk["lang"].to_pylist()
            ]
        )
        label_index = np.arange(len(labels)), labels
        losses = np.stack(
            [
                -_log_posteriors(entropies, lengths, t)[label_index]
                for t in _TEMPERATURES
            ],
            axis=1,
        )
        losses = to_list_array(
            losses.ravel(), np.arange(len(labels) + 1) * len(_TEMPERATURES)
        )
        return labels, entropies[label_index], _entropy_deviation_scale(lengths), losses

    schema = "language int, entropy double, spread double, losses array<double>"
    known_lang_docs = labelled.where(col("lang").isin(models.languages))
    metrics = store(
        map_chunks(known_lang_docs, evaluate_chunk, schema, _CHUNK_BYTES).where(
            "entropy > 0"
        )
    )
    medians = metrics.groupBy("language").agg(
        percentile_approx("entropy", 0.5).alias("usual")
    )
    rows = metrics.join(F.broadcast(medians), "language").groupBy("language", "usual")
    margin = percentile_approx(expr("(entropy - usual) / spread"), 1 - rejection_rate)
    rows = rows.agg(
        margin, array(*(F.sum(col("losses")[i]) for i in range(len(_TEMPERATURES))))
    ).collect()
    if not rows:
        return models
    baselines = models.usual.copy()
    margins = models.margins.copy()
    lang_indices, *calibration, losses = map(list, zip(*rows))
    baselines[lang_indices], margins[lang_indices] = calibration
    return replace(
        models,
        usual=baselines,
        margins=margins,
        temperature=_TEMPERATURES[np.sum(losses, axis=0).argmin()],
    )


def fit_language_models(
    labelled: DataFrame, max_grams: int = 1_000_000, rejection_rate: float = 0.01
) -> LanguageModels:
    """Fit one model per language from the rows with non-null ``text`` and ``lang``.

    At most ``max_grams`` n-grams are kept across all models, bounding the broadcast at 32 bytes per n-gram. About
    ``rejection_rate`` of the texts in a known language are rejected, or none if it has too few documents to calibrate.
    """
    labelled = select_id_and_text(labelled, col("lang").cast("string")).dropna(
        subset=["text", "lang"]
    )
    doc_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    calibration_langs = [
        language for language, count in doc_counts if count >= _LEAST_TO_CALIBRATE
    ]
    is_held_out = col("lang").isin(calibration_langs) & (xxhash64("doc_id") % 10 == 0)
    with scratch_tables(labelled.sparkSession) as store:
        by_lang = (
            _discounted_shares(labelled.where(~is_held_out), max_grams, store)
            .to_pandas()
            .groupby("lang")
        )
        fitted = {
            lang: KneserNey.of(pdf["gram"].to_numpy(np.uint64), pdf["share"].to_numpy())
            for lang, pdf in by_lang
        }
        baselines = np.zeros(len(fitted))
        margins = np.full(len(fitted), np.inf)
        models = LanguageModels(list(fitted), list(fitted.values()), baselines, margins)
        return _calibrate(models, labelled.where(is_held_out), rejection_rate, store)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected`` for each row.

    The score is the calibrated probability of the predicted language among the known languages. A text is rejected if
    its cross-entropy exceeds that language's threshold. Ties are broken by language name. Texts without letters (or
    all texts, if no language was fitted) are labelled ``und`` and rejected, with score 0 and null cross-entropy.
    """
    models_bc = broadcast(documents.sparkSession, models)

    def predict_chunk(chunk: pa.RecordBatch) -> Sequence:
        fitted, n_rows = models_bc.value, chunk.num_rows
        if not fitted.languages:
            return (
                chunk["doc_id"],
                [UNDETERMINED] * n_rows,
                np.zeros(n_rows),
                [None] * n_rows,
                np.ones(n_rows, bool),
            )
        entropies, lengths = fitted.cross_entropies(chunk["text"])
        best = entropies.argmin(1)
        min_entropy = entropies.min(1)
        is_empty = lengths == 0
        predictions = pa.array([*fitted.languages, UNDETERMINED]).take(
            np.where(is_empty, len(fitted.languages), best)
        )
        scores = (
            np.exp(_log_posteriors(entropies, lengths, fitted.temperature).max(1))
            * ~is_empty
        )
        rejected = is_empty | (
            min_entropy
            > fitted.usual[best]
            + fitted.margins[best] * _entropy_deviation_scale(lengths)
        )
        return (
            chunk["doc_id"],
            predictions,
            scores,
            pa.array(min_entropy, mask=is_empty),
            rejected,
        )

    schema = "doc_id bigint, lang_pred string, score double, cross_entropy double, rejected boolean"
    return map_chunks(
        select_id_and_text(documents), predict_chunk, schema, _CHUNK_BYTES
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the models with 25% of the documents held out, then predict the language of every document."""
    documents = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_models(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )
