"""Score documents by the cross-entropy difference between a target model and a background model of all text.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both are word bigram
models, trained on all their documents and otherwise matched: they share the same vocabulary and smoothing, and
the background counts are scaled to the target size.

The vocabulary and counts stay distributed. Each block of documents shuffles its distinct words and local counts to
the shards that own them; each shard aggregates the counts and returns token IDs and corpus totals for that block's
words. Bigrams are handled the same way. Each word or bigram costs one entry per block, regardless of its frequency.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.arrays import (
    lengths_to_bounds,
    flatten_values,
    to_list_array,
    segment_ids,
    mix64,
    slice_batches,
    segment_sums,
)
from fleetmeter.llm.steps import checkpoint_and_release_shuffle, shuffle_partitions
from fleetmeter.llm.tables import read_text_table
from fleetmeter.llm.words import hash_whitespace_tokens
from fleetmeter.operators.joins import prepare_lookup

# Reserved token IDs for document boundaries and out-of-vocabulary words; regular word IDs follow.
_EDGE, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_MIN_WORD_COUNT = 2
_MODELS = ("target", "background")
_BLOCK_BYTES = 1 << 22
_ENTRIES_PER_SHARD = 2_000_000
# `places` holds a block's concatenated texts, dictionary-encoded as indices into its distinct words or tokens.
_BLOCK_SCHEMA = "doc_ids array<bigint>, in_target array<boolean>, lengths array<bigint>, places binary"
_COUNT_SCHEMA = "block bigint, shard bigint, counts binary"
_UNIGRAM_SCHEMA = "tokens array<bigint>, target array<bigint>, background array<bigint>"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_entropy double, background_entropy double"
)


@dataclass(frozen=True)
class _CorpusStats:
    """Statistics shared by all blocks. `tallies` holds each model's counts of boundary, unknown and known tokens."""

    vocabulary_size: int
    token_limit: int
    tallies: np.ndarray


def score_documents(
    documents: DataFrame, in_target: Column, smoothing: float = 1000.0
) -> DataFrame:
    """Compute n_tokens, bits per token under both models, and their difference `score` for each row (doc_id, text).

    Lower scores indicate texts more similar to those where `in_target` is true. Texts are split on whitespace
    with A-Z lowercased, and the end of a text also counts as a token. The vocabulary has no size limit and
    contains every word that occurs at least twice in the target.
    A bigram's probability is (count + smoothing * unigram probability) / (count of its first word + smoothing).
    Scoring is leave-one-out under both models, so a document gains no advantage from being in the target.

    A text that is null or has no words does not affect the models; it gets 0 tokens and null metrics. Every row is
    counted and scored regardless of its ID. With an empty target all words are unknown. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
    )
    blocks = _encode_corpus(texts)
    stats = _compute_corpus_stats(blocks)
    n_shards = _shard_count(blocks, stats.tallies[1].sum())
    bigram_totals = checkpoint_and_release_shuffle(
        blocks.drop("unigrams")
        .mapInArrow(
            partial(_count_bigrams, token_limit=stats.token_limit, n_shards=n_shards),
            _COUNT_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(
            _aggregate_bigram_shard, "to_block bigint, shard bigint, totals binary"
        )
    )

    def score_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return _score_block(block, block_totals, stats, n_shards, smoothing)

    return (
        blocks.groupBy("block")
        .cogroup(bigram_totals.groupBy("to_block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
        .withColumn("score", F.col("target_entropy") - F.col("background_entropy"))
    )


def run_cross_entropy_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document, using those labelled high-quality and non-toxic as the target."""
    labels = read_text_table(spark, data_dir, "labels")
    target_ids = (
        labels.filter((F.col("quality") == 1) & (F.col("toxic") == 0))
        .select("doc_id")
        .distinct()
    )
    documents = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged = documents.join(
        prepare_lookup(target_ids.withColumn("is_wanted", F.lit(True))),
        "doc_id",
        "left",
    )
    return score_documents(flagged, F.col("is_wanted"))


def _shard_count(blocks: DataFrame, n_entries: int) -> int:
    return max(math.ceil(n_entries / _ENTRIES_PER_SHARD), shuffle_partitions(blocks))


def _encode_corpus(texts: DataFrame) -> DataFrame:
    """Encode each block of documents as one row, with its distinct tokens and the corpus totals of its word tokens."""
    tokenized = texts.mapInArrow(_split_blocks, f"{_BLOCK_SCHEMA}, words array<bigint>")
    blocks = checkpoint_and_release_shuffle(
        tokenized.withColumn("block", F.monotonically_increasing_id())
    )
    n_shards = _shard_count(blocks, blocks.agg(F.sum(F.size("words"))).first()[0] or 0)

    def look_up_words(counts: pa.Table) -> pa.Table:
        return _look_up_words(counts, n_shards)

    vocabulary = (
        blocks.mapInArrow(partial(_count_words, n_shards=n_shards), _COUNT_SCHEMA)
        .groupBy("shard")
        .applyInArrow(
            look_up_words,
            f"to_block bigint, shard bigint, n_known bigint, {_UNIGRAM_SCHEMA}",
        )
    )
    stats_schema = "n_known bigint, last_token bigint, tallies array<bigint>"
    output_schema = (
        f"block bigint, {stats_schema}, {_BLOCK_SCHEMA}, tokens binary, unigrams binary"
    )
    cogrouped = (
        blocks.drop("words").groupBy("block").cogroup(vocabulary.groupBy("to_block"))
    )
    return checkpoint_and_release_shuffle(
        cogrouped.applyInArrow(_encode_block, output_schema)
    )


def _compute_corpus_stats(blocks: DataFrame) -> _CorpusStats:
    shape = len(_MODELS), _FIRST_WORD + 1
    count_sums = (F.sum(F.col("tallies")[i]) for i in range(math.prod(shape)))
    stats_row = blocks.agg(F.sum("n_known"), F.max("last_token"), *count_sums).first()
    n_known, max_token_id, *counts = (value or 0 for value in stats_row)
    return _CorpusStats(
        n_known + _FIRST_WORD, max_token_id + 1, np.reshape(counts, shape)
    )


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word hashes and per-text word counts, tokenizing in slices that fit the CPU cache."""
    words, bounds = zip(
        *(hash_whitespace_tokens(part["text"]) for part in slice_batches([batch]))
    )
    return np.concatenate(words), np.concatenate([np.diff(part) for part in bounds])


def _split_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _BLOCK_BYTES):
        words, lengths = _tokenize_batch(batch)
        words, indices = np.unique(words, return_inverse=True)
        yield pa.record_batch(
            {
                "doc_ids": _to_single_list_array(batch["doc_id"]),
                "in_target": _to_single_list_array(batch["in_target"]),
                "lengths": _to_single_list_array(lengths),
                "places": [_pack_integers(indices)],
                "words": _to_single_list_array(words.view(np.int64)),
            }
        )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, [0, len(values)])


def _pack_integers(values: np.ndarray) -> bytes:
    """Compress a 1D or 2D integer array into one binary value, prefixed with its uncompressed size.

    Bytes are grouped by significance (byte shuffling), so the high bytes of small or sorted integers compress well.
    """
    planes = (
        np.ascontiguousarray(values, np.int64).reshape(-1, 1).view(np.uint8).T.tobytes()
    )
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def _pack_segments(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [_pack_integers(rows[:, start:end]) for start, end in pairwise(bounds)],
        pa.binary(),
    )


def _unpack_integers(
    values: pa.Array | pa.ChunkedArray, n_rows: int = 1
) -> list[np.ndarray]:
    """Decompress each packed value into an integer array with `n_rows` rows."""
    planes = (
        pa.decompress(value[8:], int.from_bytes(value[:8]), "zstd")
        for value in values.to_pylist()
    )
    return [
        np.frombuffer(part, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .reshape(n_rows, -1)
        for part in planes
    ]


def _iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _decode_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's dictionary indices, document bounds and per-token target mask."""
    lengths = flatten_values(block["lengths"])[0]
    return (
        _unpack_integers(block["places"])[0].ravel(),
        lengths_to_bounds(lengths),
        _target_mask(block, lengths),
    )


def _target_mask(block: pa.RecordBatch | pa.Table, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.array(block["in_target"][0].as_py(), bool), lengths)


def _counts_by_shard(
    block: pa.RecordBatch,
    keys: np.ndarray,
    shards: np.ndarray,
    indices: np.ndarray,
    in_target: np.ndarray,
) -> pa.RecordBatch:
    """Count how often `indices` references each key, returning one row per shard. `keys` must be sorted by shard."""
    shards, sizes = np.unique(shards, return_counts=True)
    counts = np.stack(
        [
            keys,
            np.bincount(indices[in_target], minlength=len(keys)),
            np.bincount(indices),
        ]
    )
    return pa.record_batch(
        {
            "block": pa.repeat(block["block"][0], len(shards)),
            "shard": shards,
            "counts": _pack_segments(counts, lengths_to_bounds(sizes)),
        }
    )


def _aggregate_counts(
    counts: pa.Table,
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Return per-model totals for a shard's distinct keys, each input key's index into them, and the block bounds."""
    partials = _unpack_integers(counts["counts"], 1 + len(_MODELS))
    (keys, *by_model), bounds = np.hstack(partials), lengths_to_bounds(
        np.array([part.shape[1] for part in partials])
    )
    indices = np.unique(keys, return_inverse=True)[1]
    return (
        {
            name: np.bincount(indices, model_counts)
            for name, model_counts in zip(_MODELS, by_model)
        },
        indices,
        bounds,
    )


def _count_words(
    batches: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_single_row_batches(batches):
        indices, _, in_target = _decode_block(block)
        words = flatten_values(block["words"])[0]
        # Hashes are range-partitioned, so the sorted words are already in shard order.
        shards = (words.view(np.uint64) >> np.uint64(32)).view(
            np.int64
        ) * n_shards >> 32
        yield _counts_by_shard(block, words, shards, indices, in_target)


def _look_up_words(counts: pa.Table, n_shards: int) -> pa.Table:
    """Return the token IDs and corpus totals of each block's words, preserving input order."""
    totals, indices, bounds = _aggregate_counts(counts)
    is_known = totals["target"] >= _MIN_WORD_COUNT
    # Interleave IDs across shards to keep them globally unique.
    word_ids = (np.cumsum(is_known) - 1) * n_shards + counts["shard"][0].as_py()
    columns = {"tokens": np.where(is_known, word_ids + _FIRST_WORD, _UNKNOWN), **totals}
    block_ids = counts["block"].to_numpy()
    return pa.table(
        {
            "to_block": counts["block"],
            "shard": counts["shard"],
            # Emit the count for only one block, so that summing over all blocks gives the vocabulary size.
            "n_known": np.where(block_ids == block_ids.min(), is_known.sum(), 0),
            **{
                name: to_list_array(values.astype(np.int64)[indices], bounds)
                for name, values in columns.items()
            },
        }
    )


def _encode_block(block: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Map words to token IDs and end each non-empty text with _EDGE. The token list starts with _EDGE and _UNKNOWN."""
    vocabulary = vocabulary.sort_by("shard")
    word_tokens = np.append([_EDGE, _UNKNOWN], flatten_values(vocabulary["tokens"])[0])
    tokens, first_indices, token_indices = np.unique(
        word_tokens, return_index=True, return_inverse=True
    )
    indices, bounds, _ = _decode_block(block)
    has_words = np.diff(bounds) > 0
    lengths = np.diff(bounds) + has_words
    indices = np.insert(
        token_indices[indices + _FIRST_WORD], bounds[1:][has_words], _EDGE
    )
    kinds = np.minimum(indices, _FIRST_WORD)
    counts = [
        np.bincount(subset, minlength=_FIRST_WORD + 1)
        for subset in (kinds[_target_mask(block, lengths)], kinds)
    ]
    unigrams = np.stack(
        [
            np.append([0, 0], flatten_values(vocabulary[name])[0])[first_indices]
            for name in _MODELS
        ]
    )
    return pa.table(
        {
            "block": block["block"],
            "n_known": [vocabulary["n_known"].to_numpy().sum()],
            "last_token": tokens[-1:],
            "tallies": _to_single_list_array(np.concatenate(counts)),
            "doc_ids": block["doc_ids"],
            "in_target": block["in_target"],
            "lengths": _to_single_list_array(lengths),
            "places": [_pack_integers(indices)],
            "tokens": [_pack_integers(tokens)],
            "unigrams": [_pack_integers(unigrams)],
        }
    )


def _extract_bigrams(
    tokens: np.ndarray, token_limit: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct bigrams sorted by shard, their shard IDs, and each token's bigram index."""
    # A block ends with a boundary token, which wraps around to precede its first word.
    bigrams, indices = np.unique(
        np.roll(tokens, 1) * token_limit + tokens, return_inverse=True
    )
    shards = mix64(bigrams.view(np.uint64)) % np.uint64(n_shards)
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return bigrams[order], shards[order].view(np.int64), inverse_order[indices]


def _count_bigrams(
    batches: Iterable[pa.RecordBatch], token_limit: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_single_row_batches(batches):
        indices, _, in_target = _decode_block(block)
        tokens = _unpack_integers(block["tokens"])[0].ravel()[indices]
        yield _counts_by_shard(
            block, *_extract_bigrams(tokens, token_limit, n_shards), in_target
        )


def _aggregate_bigram_shard(counts: pa.Table) -> pa.Table:
    """Return the corpus totals of each block's bigrams, preserving input order."""
    totals, indices, bounds = _aggregate_counts(counts)
    return pa.table(
        {
            "to_block": counts["block"],
            "shard": counts["shard"],
            "totals": _pack_segments(
                np.stack([totals[name][indices] for name in _MODELS]), bounds
            ),
        }
    )


def _score_block(
    block: pa.Table,
    totals: pa.Table,
    stats: _CorpusStats,
    n_shards: int,
    smoothing: float,
) -> pa.Table:
    vocab_size = stats.vocabulary_size
    token_indices, bounds, in_target = _decode_block(block)
    lengths = np.diff(bounds)
    doc_indices = segment_ids(bounds)
    bigram_indices = _extract_bigrams(
        _unpack_integers(block["tokens"])[0].ravel()[token_indices],
        stats.token_limit,
        n_shards,
    )[2]
    doc_bigrams, doc_unigrams = (
        _count_within_documents(doc_indices, values)
        for values in (bigram_indices, token_indices)
    )
    unigram_totals = _unpack_integers(block["unigrams"], len(_MODELS))[0]
    # A block with no words receives no totals from any shard.
    shard_totals = _unpack_integers(totals.sort_by("shard")["totals"], len(_MODELS))
    bigram_totals = (
        np.hstack(shard_totals)
        if shard_totals
        else np.empty((len(_MODELS), 0), np.int64)
    )
    target_size = stats.tallies[0].sum() - in_target * lengths[doc_indices]

    def cross_entropy(model: int, name: str, in_model: np.ndarray | bool) -> pa.Array:
        unigrams = np.append(
            stats.tallies[model, :_FIRST_WORD], unigram_totals[model, _FIRST_WORD:]
        )
        scale = target_size / np.maximum(
            stats.tallies[model].sum() - in_model * lengths[doc_indices], 1
        )
        word_counts = scale * (unigrams[token_indices] - in_model * doc_unigrams)
        bigram_counts = scale * np.maximum(
            bigram_totals[model, bigram_indices] - in_model * doc_bigrams, 0
        )
        # A text's first word has the boundary token as context, so use the count of that text's last token.
        context_counts = np.roll(word_counts, 1)
        context_counts[bounds[:-1][lengths > 0]] = word_counts[
            bounds[1:][lengths > 0] - 1
        ]
        losses = np.log2(
            (context_counts + smoothing)
            / (
                bigram_counts
                + smoothing * (word_counts + 1) / (target_size + vocab_size)
            )
        )
        return pa.array(
            segment_sums(losses, bounds) / np.maximum(lengths, 1), mask=lengths == 0
        )

    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_tokens": lengths,
            "target_entropy": cross_entropy(0, "target", in_target),
            "background_entropy": cross_entropy(1, "background", True),
        }
    )


def _count_within_documents(doc_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the occurrences of each value within its document."""
    _, indices, counts = np.unique(
        doc_indices << 32 | values, return_inverse=True, return_counts=True
    )
    return counts.astype(np.int32)[indices]
