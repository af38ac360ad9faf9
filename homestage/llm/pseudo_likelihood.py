"""Score documents by pseudo-log-likelihood under a masked language model trained on the corpus.

The score is the sum of each word's log-probability given its left and right context (Salazar et al., "Masked language
model scoring"). Training uses local SGD: the corpus is partitioned into shards, each task trains a model replica on
one shard, and the averaged replica weights initialize the next stage. All documents are used both to build the
vocabulary and to train.

The network predicts frequent words directly and rare words by their word shape. A rare word's probability is
P(shape | context) * P(word | shape), where the second factor comes from a lookup table of all rare words. A bounded
number of the table's most frequent words are broadcast, and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from homestage.llm.arrays import SortedHashIndex, mix64, counts_to_offsets, segment_sums
from homestage.llm.blocks import batch_parts, map_buckets
from homestage.llm.corpus import (
    Store,
    broadcast,
    select_id_and_text,
    read_documents,
    scratch_tables,
)
from homestage.llm.texts import (
    Texts,
    make_batch_builder,
    iter_chunks,
    to_list_array,
    map_chunks,
)
from homestage.llm.window_network import WindowNetwork
from homestage.runtime import stored

_REPLICA_SCHEMA = "bucket bigint, examples bigint, weights binary"
_REPLICAS_PER_TASK = 16
_COUNT_SCHEMA = "word bigint, shape int, n bigint"
_WORD_COUNT_BATCH_SIZE = 1_000_000
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, log_likelihood double, gain bigint, rare array<bigint>"
# Broadcast a rare word if it makes up at least 1/N of all rare-word occurrences. This caps the table at 33 MB.
_MOST_BROADCAST_WORDS = 1_000_000
# Sum log-probabilities as fixed-point integers so that the result doesn't depend on row order.
_UNITS_PER_NAT = 1 << 28


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for one epoch split into ``stages``. Each task masks ``mask_rate`` of about ``shard_words`` words.

    The target word is never part of the network's input, so every word can be a target, which is the default.
    """

    stages: int = 4
    shard_words: int = 1_000_000
    mask_rate: float = 1.0
    steps_per_shard: int = 100
    learning_rate: float = 0.02
    seed: int = 0


def _extract_word_features(
    column: pa.Array, n_shapes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, word shapes and per-text word counts.

    A word's shape is a hash bucket computed from its first two bytes and its last byte.
    """
    texts = Texts.of(column)
    words = texts.words()
    data = np.frombuffer(texts.data, np.uint8)
    first = data[words.starts]
    second = data[np.minimum(words.starts + 1, words.ends - 1)]
    last = data[words.ends - 1]
    affixes = (first.astype(np.uint64) << np.uint64(8) | second) << np.uint64(8) | last
    return (
        texts.hashes(words).view(np.int64),
        (mix64(affixes) % np.uint64(n_shapes)).astype(np.int32),
        words.counts,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Maps frequent words to dedicated tokens and all others to shape tokens, which use the first ``shapes`` IDs.

    An unseen word gets the P(word | shape) it would have if it were added to the corpus once.
    """

    shapes: int
    hashes: SortedHashIndex
    tokens: np.ndarray
    counts: np.ndarray

    @property
    def unseen_log_shares(self) -> np.ndarray:
        return -np.log1p(self.counts[: self.shapes])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word hashes, token IDs and per-text word counts."""
        hashes, tokens, counts = _extract_word_features(column, self.shapes)
        found, positions = self.hashes.find(hashes)
        tokens[found] = self.tokens[positions]
        return hashes, tokens, counts


def _build_vocabulary(
    texts: DataFrame, size: int, store: Store
) -> tuple[Vocabulary, DataFrame]:
    """Build the vocabulary and a table of each rare ``word`` with its count ``n`` and ``gain``.

    The gain is log P(word | shape) minus that of an unseen word with the same shape, in fixed-point units.
    """
    n_shapes = max(1, size // 4)
    build_batch = make_batch_builder(_COUNT_SCHEMA)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            _extract_word_features(chunk["text"], n_shapes)[:2]
            for chunk in iter_chunks(batches)
        )
        for buffered_parts in batch_parts(
            parts, _WORD_COUNT_BATCH_SIZE, lambda part: len(part[0])
        ):
            hashes, word_shapes = map(np.concatenate, zip(*buffered_parts))
            encoded = pa.array(hashes).dictionary_encode()
            codes = encoded.indices.to_numpy()
            shape_by_code = np.zeros(len(encoded.dictionary), np.int32)
            shape_by_code[codes] = word_shapes
            yield build_batch([encoded.dictionary, shape_by_code, np.bincount(codes)])

    partial_counts = texts.select("text").mapInArrow(count_words, _COUNT_SCHEMA)
    word_counts = store(
        partial_counts.groupBy("word", "shape").agg(F.sum("n").alias("n"))
    )
    frequent_words = (
        word_counts.where("n > 1")
        .orderBy(desc("n"), "word")
        .limit(size - n_shapes)
        .toArrow()
    )
    hashes, frequent_shapes, frequent_counts = (
        column.to_numpy() for column in frequent_words.columns
    )
    counts = np.zeros(size, np.int64)
    for shape, total in word_counts.groupBy("shape").agg(F.sum("n")).collect():
        counts[shape] = total
    np.subtract.at(counts, frequent_shapes, frequent_counts)
    counts[n_shapes : n_shapes + len(hashes)] = frequent_counts
    sort_order = np.argsort(hashes)
    vocabulary = Vocabulary(
        n_shapes, SortedHashIndex(hashes[sort_order]), n_shapes + sort_order, counts
    )

    spark = texts.sparkSession
    totals = spark.createDataFrame(
        pa.table(
            {"shape": np.arange(n_shapes, dtype=np.int32), "total": counts[:n_shapes]}
        )
    )
    vocab_words = spark.createDataFrame(
        [(word,) for word in hashes.tolist()], "word bigint"
    )
    rare_words = word_counts.join(F.broadcast(vocab_words), "word", "left_anti").join(
        F.broadcast(totals), "shape"
    )
    gain = log(col("n") / col("total")) + log1p("total")
    return vocabulary, rare_words.select(
        "word", "n", rint(gain * _UNITS_PER_NAT).cast("bigint").alias("gain")
    )


@dataclass(frozen=True)
class MaskedModel:
    """A trained network with its vocabulary. Only ``rare_words``, a table on shared storage, grows with the corpus."""

    network: WindowNetwork
    vocabulary: Vocabulary
    weights: np.ndarray
    rare_words: DataFrame | None


def _broadcast_model(spark: SparkSession, model: MaskedModel) -> Broadcast[MaskedModel]:
    return broadcast(spark, replace(model, rare_words=None))


def _train_shard(
    shard: pa.Table, model: MaskedModel, config: TrainingConfig, stage: int
) -> Sequence:
    shard_id = shard["bucket"][0].as_py()
    rng = np.random.default_rng([config.seed, stage, shard_id])
    examples = []
    for chunk in iter_chunks(shard.sort_by("text").to_batches()):
        _, tokens, counts = model.vocabulary.encode(chunk["text"])
        masked_indices = np.flatnonzero(rng.random(len(tokens)) < config.mask_rate)
        examples.append(
            (
                model.network.contexts(tokens, counts).take(masked_indices, axis=0),
                tokens[masked_indices],
            )
        )
    contexts, tokens = map(np.concatenate, zip(*examples))
    permutation = rng.permutation(len(tokens))
    learning_rate = config.learning_rate / math.sqrt(stage + 1)
    contexts = contexts.take(permutation, axis=0)
    tokens = tokens[permutation]
    weights = model.network.trained(
        model.weights, contexts, tokens, config.steps_per_shard, learning_rate
    )
    return [shard_id], [len(tokens)], [weights.tobytes()]


def _average_weights(copies: pa.Table) -> Sequence:
    copies = copies.sort_by("weights")
    example_counts = copies["examples"].to_numpy()
    weights = np.stack(
        [
            np.frombuffer(replica.as_buffer(), np.float32)
            for replica in copies["weights"]
        ]
    )
    mean = np.average(
        weights, axis=0, weights=example_counts if example_counts.any() else None
    )
    return (
        [copies["bucket"][0].as_py()],
        [example_counts.sum()],
        [mean.astype(np.float32).tobytes()],
    )


def _train_stage(
    texts: DataFrame, model: MaskedModel, config: TrainingConfig, stage: int
) -> MaskedModel:
    n_shards = max(
        1, math.ceil(model.vocabulary.counts.sum() / config.stages / config.shard_words)
    )
    slot = pmod(
        xxhash64(coalesce("doc_id", xxhash64("text")), lit(config.seed)),
        config.stages * n_shards,
    )
    stage_texts = texts.where(slot % config.stages == stage).select(
        floor(slot / config.stages).alias("bucket"), "text"
    )
    model_bc = _broadcast_model(texts.sparkSession, model)
    replicas = map_buckets(
        stage_texts,
        lambda shard: _train_shard(shard, model_bc.value, config, stage),
        _REPLICA_SCHEMA,
    )
    while n_shards > 1:
        replicas = replicas.withColumn(
            "bucket", floor(col("bucket") / _REPLICAS_PER_TASK)
        )
        replicas = map_buckets(replicas, _average_weights, _REPLICA_SCHEMA)
        n_shards = math.ceil(n_shards / _REPLICAS_PER_TASK)
    averaged = replicas.collect()
    return (
        replace(model, weights=np.frombuffer(averaged[0]["weights"], np.float32))
        if averaged
        else model
    )


def fit_masked_model(
    documents: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    config: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Train on all rows. Shards are assigned by ``doc_id``, so the model doesn't depend on input partitioning."""
    texts = select_id_and_text(documents)
    with scratch_tables(documents.sparkSession) as store:
        vocabulary, rare_words = _build_vocabulary(texts, network.vocabulary, store)
        weights = network.initial_weights(
            vocabulary.counts, np.random.default_rng(config.seed)
        )
        model = MaskedModel(
            network, vocabulary, weights, stored(rare_words, "rare-words")
        )
        for stage in range(config.stages):
            model = _train_stage(texts, model, config, stage)
    return model


def _frequent_gains(model: MaskedModel) -> tuple[SortedHashIndex, np.ndarray]:
    """Collect the most frequent rare words and their gains for broadcast, as they would otherwise dominate the join."""
    occurrences = int(model.vocabulary.counts[: model.vocabulary.shapes].sum())
    min_count = max(2, math.ceil(occurrences / _MOST_BROADCAST_WORDS))
    words = (
        model.rare_words.where(col("n") >= min_count)
        .select("word", "gain")
        .toArrow()
        .sort_by("word")
    )
    return SortedHashIndex(words["word"].to_numpy()), words["gain"].to_numpy()


def _known_gains(
    hashes: np.ndarray, offsets: np.ndarray, known: SortedHashIndex, gains: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return, per text, the total gain of the words found in ``known`` and a list of the unmatched word hashes."""
    found, positions = known.find(hashes)
    found_offsets = np.searchsorted(found, offsets)
    return segment_sums(gains[positions], found_offsets), to_list_array(
        np.delete(hashes, found), offsets - found_offsets
    )


def score_pseudo_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_likelihood`` (in nats) and ``pseudo_perplexity`` for each row.

    Null texts and texts without words get a log-likelihood of 0 and a null perplexity.
    """
    model_bc = _broadcast_model(documents.sparkSession, model)
    gains_bc = broadcast(documents.sparkSession, _frequent_gains(model))

    def score_chunk(chunk: pa.RecordBatch) -> Sequence:
        network = model_bc.value.network
        vocabulary = model_bc.value.vocabulary
        weights = model_bc.value.weights
        hashes, tokens, counts = vocabulary.encode(chunk["text"])
        log_probs = network.log_probabilities(
            weights, network.contexts(tokens, counts), tokens
        )
        rare_indices = np.flatnonzero(tokens < vocabulary.shapes)
        offsets = counts_to_offsets(counts)
        log_probs[rare_indices] += vocabulary.unseen_log_shares[tokens[rare_indices]]
        gains, unmatched = _known_gains(
            hashes[rare_indices],
            np.searchsorted(rare_indices, offsets),
            *gains_bc.value,
        )
        return (
            chunk["doc_id"],
            counts,
            segment_sums(log_probs, offsets, float),
            gains,
            unmatched,
        )

    with scratch_tables(documents.sparkSession) as store:
        # Add a surrogate join key, since ``doc_id`` may be null or duplicated.
        df = map_chunks(select_id_and_text(documents), score_chunk, _SCORE_SCHEMA)
        df = store(df.withColumn("row", monotonically_increasing_id()))
        word_gains = df.select("row", explode("rare").alias("word")).join(
            model.rare_words, "word"
        )
        df = df.join(
            word_gains.groupBy("row").agg(F.sum("gain").alias("joined")), "row", "left"
        ).fillna({"joined": 0})
        log_likelihood = (
            col("log_likelihood") + (col("gain") + col("joined")) / _UNITS_PER_NAT
        )
        scores = stored(
            df.select("doc_id", "n_words", log_likelihood.alias("log_likelihood")),
            "scores",
        )
    return scores.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_words"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and use it to score each document."""
    documents = read_documents(spark, data_dir)
    return score_pseudo_likelihood(documents, fit_masked_model(documents))
