"""Detect training documents that contain benchmark text, allowing for word substitutions.

A document is contaminated if any WINDOW consecutive words, aligned with a benchmark item, differ from it in at
most MAX_SUBSTITUTIONS positions. A shorter item is treated as a single window with the same required match ratio.
Case and punctuation are ignored.

Both sides are hashed with spaced seeds: masks that include the words at their 1s and skip those at their 0s.
For any placement of the allowed substitutions, at least one mask avoids them all, so joining on the hashes has no
false negatives. Each candidate is then verified by comparing the surrounding words with the item.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.arrays import (
    lengths_to_bounds,
    flatten_values,
    to_list_array,
    concat_ranges,
    slice_batches,
)
from fleetmeter.llm.keys import DOCUMENT_KEY, document_key, anti_join_by_key
from fleetmeter.llm.tables import read_text_table
from fleetmeter.llm.words import hash_normalized_words, valid_text, window_hashes
from fleetmeter.operators.lineage import materialize

WINDOW = 15
MAX_SUBSTITUTIONS = 3
SEED_MASKS = ("1101111", "1111011", "11101000011")
# Masks by window length, chosen so that at least one avoids any allowed set of substitutions.
MASKS_BY_WINDOW = {
    **{window: ("1" * window,) for window in range(1, 5)},
    5: ("1111", "11101", "11011", "10111"),
    6: ("11111", "111101", "111011", "110111", "101111"),
    7: ("11111", "111011", "110111"),
    8: ("1101111", "1111011", "111111"),
    9: ("1101111", "1111011"),
    10: ("1111101", "11010111", "110110011", "11001111", "101011011"),
    11: ("1101111", "111100011", "1100011011"),
    12: ("1101111", "1111011", "111000111"),
    13: ("1101111", "1111011", "111000111"),
    14: SEED_MASKS,
    WINDOW: SEED_MASKS,
}
_ALL_MASKS = tuple(
    dict.fromkeys(
        mask for masks in reversed(MASKS_BY_WINDOW.values()) for mask in masks
    )
)

# Training hashes are prefiltered with a Bloom filter of the benchmark hashes to reduce shuffle volume.
# Its size is fixed at 16 MB; saturating it only makes the join more expensive.
_FILTER_CELLS = 1 << 21
_WORDS_PER_REGION = 256


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Check each row of `documents` (doc_id, text) for overlap with the `benchmark` items (item_id, text).

    Returns doc_id, `contaminated`, `n_items` (distinct item texts matched), and the longest overlap's
    `matched_words` and `item_id` (the smallest on ties). An item shorter than WINDOW words matches if 80% of its
    words do, so an item of up to four words matches wherever it occurs in full, however common the phrase. Texts
    without words are clean and match nothing. IDs may be null or duplicated on both sides; other columns are ignored.
    """
    overlap_stats = (
        _find_overlaps(documents, benchmark)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.size(F.collect_set("item_key")).alias("n_items"),
            F.max("matched_words").alias("matched_words"),
            F.min_by("item_id", F.struct(-F.col("matched_words"), "item_id")).alias(
                "item_id"
            ),
        )
    )
    return (
        documents.select("doc_id", *document_key())
        .join(overlap_stats, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            *(
                F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
                for name in ("n_items", "matched_words")
            ),
            "item_id",
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that find_contamination flags, preserving all columns."""
    return anti_join_by_key(
        documents,
        document_key(),
        _find_overlaps(documents, benchmark).select(*DOCUMENT_KEY),
    )


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the documents table for passages from the benchmark table."""
    return find_contamination(
        *(read_text_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def _find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the document key, item_key, item_id and matched_words of each verified alignment."""
    item_texts = benchmark.select("item_id", valid_text()).withColumn(
        "item_key", F.xxhash64("text")
    )
    item_ids = materialize(
        item_texts.groupBy("item_key").agg(F.min("item_id").alias("item_id"))
    )
    items = materialize(
        item_texts.select("item_key", "text")
        .distinct()
        .mapInArrow(
            _seed_items,
            "item_key bigint, words array<bigint>, seeds array<struct<seed: bigint, at: bigint>>",
        )
    )
    item_seeds = items.select("item_key", F.inline("seeds")).withColumnRenamed(
        "at", "item_at"
    )

    # Hash documents only with the masks that this benchmark's items use.
    window_sizes = (
        items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect()
    )
    seed_regions = partial(
        _seed_regions,
        masks={mask for window, in window_sizes for mask in MASKS_BY_WINDOW[window]},
        bloom=documents.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds)
        ),
    )
    regions = materialize(
        documents.select(*document_key(), valid_text()).mapInArrow(
            seed_regions,
            "id_hash bigint, text_hash bigint, region bigint, words array<bigint>,"
            " seeds array<struct<seed: bigint, at: bigint>>",
        )
    )
    region_key = [*DOCUMENT_KEY, "region"]
    alignments = (
        regions.select(*region_key, F.inline("seeds"))
        .join(item_seeds, "seed")
        .select(
            *region_key, "item_key", (F.col("at") - F.col("item_at")).alias("shift")
        )
        .distinct()
    )
    return (
        alignments.join(regions.drop("seeds"), region_key)
        .join(items.select("item_key", F.col("words").alias("item_words")), "item_key")
        .mapInArrow(
            _verify_alignments,
            "id_hash bigint, text_hash bigint, item_key bigint, matched_words bigint",
        )
        .join(item_ids, "item_key")
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter, setting three bits of one cell per seed. Collects at most _FILTER_CELLS rows."""
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (32, 40, 48)
    )
    nonzero_cells = (
        seeds.groupBy(F.pmod("seed", F.lit(_FILTER_CELLS)))
        .agg(F.bit_or(F.expr(bitmask_expr)))
        .toArrow()
    )
    cells = np.zeros(_FILTER_CELLS, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return cells


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that may be in the Bloom filter."""
    cells = bloom.take(seeds & (_FILTER_CELLS - 1))
    positions = np.flatnonzero(cells)
    for shift in (32, 40, 48):
        positions = positions[
            (cells[positions] >> ((seeds[positions] >> shift) & 63)) & 1 == 1
        ]
    return positions


def _mask_seeds(
    words: np.ndarray, bounds: np.ndarray, mask: str, bloom: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return one mask's seeds and positions, excluding any that cross a text boundary or fail the Bloom filter."""
    offsets = [i for i, bit in enumerate(mask) if bit == "1"]
    seeds = window_hashes(words, offsets).view(np.int64) + _ALL_MASKS.index(mask)
    positions = (
        np.arange(len(seeds)) if bloom is None else _probe_bloom_filter(seeds, bloom)
    )
    positions = positions[
        positions + len(mask) <= bounds[np.searchsorted(bounds, positions, "right")]
    ]
    return seeds[positions], positions


def _item_seeds(
    words: np.ndarray, bounds: np.ndarray, mask: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return one mask's seeds and positions for the items whose length requires that mask."""
    window_sizes = [
        window for window, masks in MASKS_BY_WINDOW.items() if mask in masks
    ]
    uses_mask = np.isin(np.minimum(np.diff(bounds), WINDOW), window_sizes)
    seeds, positions = _mask_seeds(words, bounds, mask, None)
    is_used = np.repeat(uses_mask, np.diff(bounds))[positions]
    return seeds[is_used], positions[is_used]


def _merge_seeds_by_position(
    seeds_per_mask: Iterable[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Merge the seeds (row 0) of several masks, sorted by position (row 1)."""
    entries = np.concatenate([np.empty((2, 0), np.int64), *seeds_per_mask], axis=1)
    return entries.take(np.argsort(entries[1], kind="stable"), axis=1)


def _seed_lists(
    seeds: np.ndarray, positions: np.ndarray, bounds: np.ndarray, starts: np.ndarray
) -> pa.Array:
    entries = pa.StructArray.from_arrays(
        [seeds, positions - np.repeat(starts, np.diff(bounds))], ["seed", "at"]
    )
    return to_list_array(entries, bounds)


def _seed_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, bounds = hash_normalized_words(batch["text"])
        seeds, positions = _merge_seeds_by_position(
            _item_seeds(words, bounds, mask) for mask in _ALL_MASKS
        )
        columns = {
            "item_key": batch["item_key"],
            "words": to_list_array(words.view(np.int64), bounds),
            "seeds": _seed_lists(
                seeds, positions, np.searchsorted(positions, bounds), bounds[:-1]
            ),
        }
        yield pa.record_batch(columns).filter(np.diff(bounds) > 0)


def _seed_regions(
    batches: Iterable[pa.RecordBatch], masks: Collection[str], bloom: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds that pass the Bloom filter, grouped by starting text region, with their surrounding words."""
    for batch in slice_batches(batches):
        words, bounds = hash_normalized_words(batch["text"])
        seeds, positions = _merge_seeds_by_position(
            _mask_seeds(words, bounds, mask, bloom.value) for mask in masks
        )
        rows = np.searchsorted(bounds, positions, "right") - 1
        regions = (positions - bounds[rows]) // _WORDS_PER_REGION
        first_indices = np.unique(bounds[rows] + regions, return_index=True)[1]
        seed_bounds, rows = (
            np.append(first_indices, len(positions)),
            rows[first_indices],
        )
        starts = np.maximum(positions[first_indices] - WINDOW, bounds[rows])
        lengths = (
            np.minimum(positions[seed_bounds[1:] - 1] + WINDOW, bounds[rows + 1])
            - starts
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
                "region": regions[first_indices],
                "words": to_list_array(
                    words[concat_ranges(starts, lengths)].view(np.int64),
                    lengths_to_bounds(lengths),
                ),
                "seeds": _seed_lists(seeds, positions, seed_bounds, starts),
            }
        )


def _verify_alignments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        regions, items = (
            np.split(*flatten_values(batch[name]))[1:-1]
            for name in ("words", "item_words")
        )
        n_matched = np.array(
            list(map(_count_matched_words, regions, items, batch["shift"].to_pylist())),
            np.int64,
        )
        yield batch.select([*DOCUMENT_KEY, "item_key"]).append_column(
            "matched_words", n_matched
        ).filter(n_matched > 0)


def _count_matched_words(words: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Count matching words with the item aligned at offset `shift`, or return 0 if no window meets the threshold."""
    start = max(shift, 0)
    stop = min(shift + len(item), len(words))
    is_match = words[start:stop] == item[start - shift : stop - shift]
    max_window_matches = np.convolve(is_match, np.ones(WINDOW, np.int64)).max()
    window = min(WINDOW, len(item))
    return (
        int(is_match.sum())
        if max_window_matches >= window - window * MAX_SUBSTITUTIONS // WINDOW
        else 0
    )
