"""Exact substring deduplication: remove every passage that occurs more than once, using suffix arrays.

A *window* is a `min_length`-byte substring of one text. The suffix array is sharded by content, so that identical
windows land in the same shard:

1. A window's *anchor* (minimizer) is the smallest hash among its fixed-length substrings. Consecutive windows with
   the same anchor form a *piece*, stored as one row. Pieces whose anchor occurs only once cannot contain a duplicate.
2. The remaining pieces are shuffled by anchor. Each task sorts their suffixes a block at a time, and a window is
   repeated if it shares a `min_length`-byte prefix with a neighbour in the suffix array.
3. A skewed anchor with too many pieces for one shard is salted across several. Each of these forwards one copy of
   every distinct window to the next pass, whose longer anchors are more selective. Eventually the anchor is the
   whole window, and every pass reduces the remaining duplicates by a factor of the shard size.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_bytes,
    is_run_start,
    segment_ids,
    concat_ranges,
    mix64,
    slice_batches,
)
from fleetmeter.llm.keys import DOCUMENT_KEY, document_key
from fleetmeter.llm.steps import checkpoint_and_release_shuffle
from fleetmeter.llm.suffix_array import common_prefix_lengths, build_suffix_array
from fleetmeter.llm.tables import read_text_table
from fleetmeter.llm.words import WORD_PATTERN

MIN_LENGTH = 200
PIECES_PER_SHARD = 512

_CHUNK_KEY = [*DOCUMENT_KEY, "start"]
_CHUNK_SCHEMA = "id_hash bigint, text_hash bigint, start int"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

_WINDOWS_PER_CHUNK = 1 << 15
_WINDOWS_PER_PIECE = 256
_BLOCK_BYTES = 1 << 18


def find_repeated_spans(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Find each row's UTF-8 byte ranges that are covered by a repeated substring of `min_length` bytes.

    Returns doc_id, n_bytes, `spans` (the maximal ranges, `start` inclusive and `stop` exclusive), `kept_bytes`
    (the remaining bytes) and `kept_text` (those bytes decoded, dropping characters split by a span). Every
    occurrence counts, including overlapping ones within a text, but matches never cross texts. Null text is treated
    as empty. Each row is a separate document regardless of its id, so duplicate rows match each other. Other
    columns are ignored.
    """
    return _strip_document_spans(
        documents.select("doc_id", "text"), min_length, pieces_per_shard
    ).select("row.doc_id", "n_bytes", "spans", "kept_bytes", "kept_text")


def remove_repeated_spans(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove the spans reported by find_repeated_spans from the documents, preserving all columns.

    Documents without repeated spans are unchanged, even if their text is null or empty. Those that lose all their
    words are dropped. For the rest, `n_chars` is recomputed if the column exists.
    """
    is_unchanged = F.size("spans") == 0
    columns = {name: F.col("row")[name] for name in documents.columns}
    columns["text"] = F.when(F.col("row.text").isNotNull(), F.col("kept_text"))
    if "n_chars" in columns:
        new_length = F.length("kept_text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            new_length
        )
    return (
        _strip_document_spans(documents, min_length, PIECES_PER_SHARD)
        .filter(is_unchanged | F.col("kept_text").rlike(WORD_PATTERN))
        .select(*(value.alias(name) for name, value in columns.items()))
    )


def run_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is repeated in the corpus, with a digest of the remaining bytes."""
    return find_repeated_spans(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _strip_document_spans(
    documents: DataFrame, min_length: int, pieces_per_shard: int
) -> DataFrame:
    """Return each document's spans and remaining text. `row` holds the input columns, with non-null text emptied."""
    if min_length < 1 or pieces_per_shard < 2:
        raise ValueError(
            "min_length must be at least 1 and pieces_per_shard at least 2."
        )
    texts = documents.select(
        F.struct("*").withField("text", F.left("text", F.lit(0))).alias("row"),
        *document_key(),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    # A text has at most a few spans per piece, so the collected array is bounded by the text's length.
    spans_by_document = (
        _find_repeated_windows(
            _chunk_texts(texts, min_length), min_length, pieces_per_shard
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    )
    joined = texts.join(spans_by_document, DOCUMENT_KEY, "left").drop(*DOCUMENT_KEY)
    output_template = joined.select(
        "row",
        F.lit(0).cast("bigint").alias("n_bytes"),
        F.lit(None).cast("array<struct<start: int, stop: int>>").alias("spans"),
        F.col("text").alias("kept_bytes"),
        F.lit("").alias("kept_text"),
    )
    return joined.mapInArrow(_strip_spans_in_batches, output_template.schema)


def _chunk_texts(texts: DataFrame, min_length: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded length, so that every window lies in exactly one chunk."""
    starts = F.sequence(
        F.lit(0), F.length("text") - min_length, F.lit(_WINDOWS_PER_CHUNK)
    )

    def build_chunk(start: Column) -> Column:
        text = F.substring("text", start + 1, _WINDOWS_PER_CHUNK + min_length - 1)
        return F.struct(start.alias("start"), text.alias("text"))

    return texts.filter(F.length("text") >= min_length).select(
        *DOCUMENT_KEY, F.inline(F.transform(starts, build_chunk))
    )


def _find_repeated_windows(
    chunks: DataFrame, min_length: int, pieces_per_shard: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the repeated windows."""
    spans = []
    anchor_lengths = chain(
        [max(min_length // 4, 1), min_length - min_length // 12], repeat(min_length)
    )
    for seed, anchor_length in enumerate(anchor_lengths):
        pieces = _shard_pieces(
            chunks, min_length, anchor_length, pieces_per_shard, seed
        )
        pass_result = checkpoint_and_release_shuffle(
            pieces.repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_search_shards, min_length=min_length),
                f"{_CHUNK_SCHEMA}, stop int, text binary",
            )
        )
        spans.append(pass_result.filter(F.col("text").isNull()).drop("text"))
        chunks = pass_result.filter(F.col("text").isNotNull()).drop("stop")
        if chunks.isEmpty():
            break
    return reduce(DataFrame.unionByName, spans)


def _shard_pieces(
    chunks: DataFrame,
    min_length: int,
    anchor_length: int,
    pieces_per_shard: int,
    seed: int,
) -> DataFrame:
    """Return the pieces with a repeated anchor and their `shard`; `is_partial` flags anchors salted across shards."""
    anchors = chunks.mapInArrow(
        partial(
            _find_anchors, min_length=min_length, anchor_length=anchor_length, seed=seed
        ),
        f"{_CHUNK_SCHEMA}, offset int, length int, anchor bigint, sightings int",
    )
    repeated_anchors = checkpoint_and_release_shuffle(
        anchors.groupBy("anchor")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.ceil(F.count("*") / pieces_per_shard).alias("n_shards"),
        )
        .filter(F.col("sightings") > 1)
        .drop("sightings")
    )
    piece_ranges = checkpoint_and_release_shuffle(
        anchors.join(repeated_anchors, "anchor")
        .groupBy(*_CHUNK_KEY)
        .agg(
            F.collect_set(F.struct("offset", "length", "anchor", "n_shards")).alias(
                "cuts"
            )
        )
    )

    def build_piece(piece_range: Column) -> Column:
        start = F.col("start") + piece_range["offset"]
        salt = F.pmod(
            F.xxhash64(*DOCUMENT_KEY, start, F.lit(seed)), piece_range["n_shards"]
        )
        return F.struct(
            start.alias("start"),
            F.substring("text", piece_range["offset"] + 1, piece_range["length"]).alias(
                "text"
            ),
            F.xxhash64(piece_range["anchor"], salt).alias("shard"),
            (piece_range["n_shards"] > 1).alias("is_partial"),
        )

    return checkpoint_and_release_shuffle(
        chunks.join(piece_ranges, _CHUNK_KEY).select(
            *DOCUMENT_KEY, F.inline(F.transform("cuts", build_piece))
        )
    )


def _find_anchors(
    batches: Iterable[pa.RecordBatch], min_length: int, anchor_length: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position and anchor of each chunk's pieces. `sightings` is 2 if the anchor repeats within a piece."""
    hashes_per_window = min_length - anchor_length + 1
    for batch in slice_batches(batches, 1 << 16):
        text, bounds = flatten_bytes(batch["text"])
        hashes = _substring_hashes(text, anchor_length, seed)
        anchors = _sliding_reduce(np.minimum, hashes, hashes_per_window)
        past_last_window = bounds[1:] - min_length + 1

        is_boundary = np.append(is_run_start(anchors), True)
        is_boundary[bounds[:-1]] = is_boundary[past_last_window] = True
        piece_bounds = np.flatnonzero(is_boundary)
        extra_splits = (np.diff(piece_bounds) - 1) // _WINDOWS_PER_PIECE
        is_boundary[
            np.repeat(piece_bounds[:-1], extra_splits)
            + _WINDOWS_PER_PIECE * concat_ranges(1, extra_splits)
        ] = True
        piece_bounds = np.flatnonzero(is_boundary)
        has_repeated_anchor = np.logical_or.reduceat(
            (hashes[hashes_per_window - 1 :] == anchors) & ~is_boundary[:-1],
            piece_bounds[:-1],
        )

        rows = np.searchsorted(bounds, piece_bounds[:-1], "right") - 1
        is_within_chunk = piece_bounds[:-1] < past_last_window[rows]
        rows, piece_starts = rows[is_within_chunk], piece_bounds[:-1][is_within_chunk]
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _CHUNK_KEY},
                "offset": (piece_starts - bounds[rows]).astype(np.int32),
                "length": (
                    np.diff(piece_bounds)[is_within_chunk] + min_length - 1
                ).astype(np.int32),
                "anchor": anchors[piece_starts].view(np.int64),
                "sightings": has_repeated_anchor[is_within_chunk].astype(np.int32) + 1,
            }
        )


def _substring_hashes(text: np.ndarray, length: int, seed: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left >> np.uint64(29)
        mixed ^= left
        mixed *= HASH_MULTIPLIER
        mixed += right
        return mixed

    byte_hashes = mix64(np.arange(256 * seed + 1, 256 * seed + 257, dtype=np.uint64))
    return _sliding_reduce(combine_hashes, byte_hashes.take(text), length)


def _sliding_reduce(combine, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling; the last two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _search_shards(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows (with null `text`) and the unresolved chunks for the next pass."""
    for block in _rebatch_by_shard(batches):
        text, bounds = flatten_bytes(block["text"])
        suffix_array = build_suffix_array(
            text,
            concat_ranges(bounds[:-1], np.diff(bounds) - min_length + 1),
            min_length,
        )
        equals_previous = (
            common_prefix_lengths(text, suffix_array, min_length) == min_length
        )
        repeated = suffix_array[equals_previous | np.append(equals_previous[1:], False)]
        is_partial = block["is_partial"].to_numpy(zero_copy_only=False)[
            segment_ids(bounds)
        ]
        unresolved = suffix_array[~equals_previous & is_partial[suffix_array]]

        for windows, with_text in ((repeated, False), (unresolved, True)):
            rows, run_starts, lengths = _covered_runs(windows, bounds, min_length)
            starts = block["start"].to_numpy()[rows] + run_starts - bounds[rows]
            texts = (
                [text[i : i + n].tobytes() for i, n in zip(run_starts, lengths)]
                if with_text
                else [None] * len(rows)
            )
            yield pa.record_batch(
                {
                    **{name: block[name].take(rows) for name in DOCUMENT_KEY},
                    "start": starts.astype(np.int32),
                    "stop": (starts + lengths).astype(np.int32),
                    "text": pa.array(texts, pa.binary()),
                }
            )


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks of complete shards. The input must be sorted by shard."""
    buffered = None
    for batch in slice_batches(batches, _BLOCK_BYTES):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        shards = buffered["shard"].to_numpy()
        if last_shard_start := int(np.searchsorted(shards, shards[-1])):
            yield buffered.slice(0, last_shard_start)
            buffered = buffered.slice(last_shard_start)
    if buffered is not None:
        yield buffered


def _covered_runs(
    windows: np.ndarray, bounds: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the piece index, start offset and byte length of each run of consecutive windows within a piece."""
    windows = np.sort(windows)
    rows = segment_ids(bounds)[windows]
    run_starts = np.flatnonzero(
        is_run_start(windows - np.arange(len(windows))) | is_run_start(rows)
    )
    return (
        rows[run_starts],
        windows[run_starts],
        np.diff(run_starts, append=len(windows)) + min_length - 1,
    )


def _strip_spans_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        spans = [
            _merge_spans(raw_spans or []) for raw_spans in batch["spans"].to_pylist()
        ]
        kept_segments = [
            _segments_outside_spans(text, text_spans)
            for text, text_spans in zip(texts, spans)
        ]
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, _SPAN_LIST_TYPE),
                "kept_bytes": pa.array(map(b"".join, kept_segments), pa.binary()),
                "kept_text": pa.array(
                    [
                        "".join(segment.decode(errors="ignore") for segment in segments)
                        for segments in kept_segments
                    ]
                ),
            }
        )


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    return merged


def _segments_outside_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    starts = [0, *(span["stop"] for span in spans)]
    stops = [*(span["start"] for span in spans), len(text)]
    return [text[start:stop] for start, stop in zip(starts, stops)]
