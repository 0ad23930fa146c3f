"""Sets of word shingles and their MinHash signatures."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmeter.llm.arrays import (
    lengths_to_bounds,
    is_run_start,
    to_list_array,
    mix64,
    slice_batches,
)
from fleetmeter.llm.words import hash_whitespace_tokens, window_hashes

SIGNATURE_LENGTH = 128

_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `shingle_words` words yields a single shingle, or none if it has no words.
    """
    words, bounds = hash_whitespace_tokens(texts)
    shingles = window_hashes(words, range(shingle_words))

    def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < shingle_words:
            return window_hashes(words[start:stop], range(max(stop - start, 1)))
        sorted_shingles = np.sort(shingles[start : stop - shingle_words + 1])
        return sorted_shingles[is_run_start(sorted_shingles)]

    return [
        get_distinct_shingles(start, stop) for start, stop in pairwise(bounds.tolist())
    ]


def is_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    """Check whether the Jaccard similarity of two sets is at least `threshold`, using exact arithmetic."""
    combined = np.sort(np.concatenate((left, right)))
    intersection_size = int(np.count_nonzero(combined[1:] == combined[:-1]))
    return threshold.denominator * intersection_size >= threshold.numerator * (
        len(combined) - intersection_size
    )


def compute_minhash_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute n_shingles, the shingle set's `digest` and its MinHash `signature` per (doc_id, text_hash, text) row.

    Each signature entry encodes both its position and its value: it is the hash of the minimum shingle under that
    position's permutation, plus the position index. An empty set has an empty signature.
    """
    return texts.mapInArrow(
        partial(_sketch_texts, shingle_words=shingle_words),
        "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, signature array<bigint>",
    )


def _sketch_texts(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    positions = np.arange(SIGNATURE_LENGTH, dtype=np.uint64)
    multipliers = (mix64(positions + np.uint64(1)).astype(np.uint32) | np.uint32(1))[
        :, None
    ]

    def find_min_shingles(shingles: np.ndarray) -> np.ndarray:
        if len(shingles) > _SHINGLE_BATCH_SIZE:
            shingles = np.concatenate(
                [find_min_shingles(half) for half in np.array_split(shingles, 2)]
            )
        return shingles[(multipliers * shingles.astype(np.uint32)).argmin(axis=1)]

    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        signatures = [
            find_min_shingles(shingles) + positions if len(shingles) else shingles
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(
                    [
                        blake2b(shingles.tobytes(), digest_size=16).digest()
                        for shingles in sets
                    ]
                ),
                "signature": to_list_array(
                    np.concatenate(signatures).view(np.int64),
                    lengths_to_bounds([len(signature) for signature in signatures]),
                ),
            }
        )
