"""Hashed sparse features for two views of a document: its text content and its page metadata."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmeter.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_bytes,
    flatten_values,
    segment_ids,
    mix64,
    segment_sums,
)
from fleetmeter.llm.words import hash_normalized_words, valid_text

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS


class SparseFeatures(NamedTuple):
    """A CSR matrix with one row per document: row i is the slice bounds[i]:bounds[i + 1] of `columns` and `values`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights.take(self.columns) * self.values, self.bounds)

    def transposed_times(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            n_features,
        )


def view_inputs(metadata_columns: Sequence[str]) -> list[Column]:
    """Return the input columns for the views: the text and the hashed values of `metadata_columns`."""
    metadata_hashes = F.array(
        *(F.xxhash64(F.lit(name), name) for name in metadata_columns)
    ).cast("array<bigint>")
    return [valid_text(), metadata_hashes.alias("facts")]


def text_view(batch: pa.RecordBatch) -> SparseFeatures:
    """Build features from the square roots of each document's relative word and byte frequencies."""
    words, word_bounds = hash_normalized_words(batch["text"])
    data, byte_bounds = flatten_bytes(batch["text"])
    word_columns = 256 + (words % np.uint64(N_FEATURES - 256)).view(np.int64)
    word_indices, word_counts = np.unique(
        segment_ids(word_bounds) << FEATURE_BITS | word_columns, return_counts=True
    )
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, byte_bounds[1:-1])]
    )
    rows, byte_columns = np.nonzero(byte_counts)

    word_freqs = word_counts / np.diff(word_bounds)[word_indices >> FEATURE_BITS]
    freqs = np.concatenate(
        (word_freqs, byte_counts[rows, byte_columns] / np.diff(byte_bounds)[rows])
    )
    flat_indices = np.concatenate((word_indices, rows << FEATURE_BITS | byte_columns))
    order = np.argsort(flat_indices, kind="stable")
    bounds = np.searchsorted(
        flat_indices[order], np.arange(len(batch) + 1) << FEATURE_BITS
    )
    return SparseFeatures(
        flat_indices[order] & (N_FEATURES - 1), np.sqrt(freqs[order]), bounds
    )


def metadata_view(batch: pa.RecordBatch) -> SparseFeatures:
    """Build features from the metadata values and the bucketed page size and layout, with no lexical features."""
    buckets = np.array(
        [
            _layout_buckets(text or b"")
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ],
        np.uint64,
    )
    layout_hashes = mix64(
        buckets + HASH_MULTIPLIER * np.arange(1, buckets.shape[1] + 1, dtype=np.uint64)
    ).view(np.int64)
    metadata_hashes = flatten_values(batch["facts"])[0]
    columns = np.hstack(
        (
            metadata_hashes.reshape(len(batch), len(metadata_hashes) // len(batch)),
            layout_hashes,
        )
    ) & (N_FEATURES - 1)
    values = np.full(columns.size, 1 / columns.shape[1])
    return SparseFeatures(
        columns.ravel(), values, np.arange(len(batch) + 1) * columns.shape[1]
    )


VIEWS = {"text": text_view, "metadata": metadata_view}


def _layout_buckets(page: bytes) -> tuple[int, ...]:
    lines = [line for line in page.split(b"\n") if line] or [b""]
    compressed_size = len(pa.compress(page, "lz4_raw"))
    return (
        len(page).bit_length(),
        len(lines).bit_length(),
        (len(page) // len(lines)).bit_length(),
        max(map(len, lines)).bit_length(),
        10 * len(set(lines)) // len(lines),
        10 * compressed_size // max(len(page), 1),
    )
