"""Identify a text's language by cross-parsing it against labelled text.

Based on Ziv and Merhav, "A Measure of Relative Entropy between Individual Sequences" (1993). A text is greedily
parsed into the longest phrases that occur in a language's sample, which the sample's suffix automaton finds in one
transition per byte. Each phrase costs the bits needed to encode a position in the sample and a length, which
compensates for different sample sizes. The language with the lowest total cost is predicted.

Both sides are normalized to lowercase UTF-8 letters and single spaces. Texts are parsed in full, in blocks of
BLOCK_BYTES that each start a new phrase, so that automaton transitions can be vectorized across thousands of blocks.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.arrays import lengths_to_bounds, slice_batches, segment_sums
from fleetmeter.llm.keys import deterministic_uniform
from fleetmeter.llm.tables import read_text_table
from fleetmeter.llm.words import SPACE, normalize_to_bytes, valid_text
from fleetmeter.operators.lineage import materialize

UNDETERMINED = "und"
BLOCK_BYTES = 512
# Limit on the combined size of all samples; an automaton has at most three ten-byte edges per sample byte.
MAX_SAMPLE_BYTES = 1 << 22

# This byte never occurs in UTF-8, so it can pad the last block of a text.
_PADDING = 0xFF
_AUTOMATON_SCHEMA = "lang string, n_bytes int, sources array<int>, bytes array<smallint>, targets array<int>"


def train_languages(
    labelled: DataFrame, rows_per_language: int = 256, bytes_per_language: int = 1 << 16
) -> DataFrame:
    """Build one suffix automaton per `lang`, as a table that can be saved and passed to identify_languages.

    Each is built from a bounded sample: equal-sized excerpts of at most `rows_per_language` distinct texts, sampled
    by hash, totalling at most `bytes_per_language` bytes (fewer if all languages combined would exceed
    MAX_SAMPLE_BYTES). Rows with a null language or no letters are ignored.
    """
    valid_rows = labelled.select("lang", valid_text()).filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    candidates = valid_rows.withColumn("draw", deterministic_uniform("text"))
    # Oversample slightly so that a language with few texts keeps all of them.
    sample_rate = (
        rows_per_language + 2 * rows_per_language**0.5
    ) / F.approx_count_distinct("draw")
    sample_rates = materialize(
        candidates.groupBy("lang").agg(sample_rate.alias("cutoff"))
    )
    byte_budget = min(
        bytes_per_language, MAX_SAMPLE_BYTES // max(sample_rates.count(), 1)
    )
    if byte_budget < min(bytes_per_language, BLOCK_BYTES):
        raise ValueError(
            f"lang has more than {MAX_SAMPLE_BYTES // BLOCK_BYTES} values, so it cannot hold languages."
        )

    def train(texts: pa.Table) -> pa.Table:
        sample = _sample_texts(
            texts.sort_by("draw")["text"][:rows_per_language].combine_chunks(),
            byte_budget,
        )
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(build_suffix_automaton(sample))
            for edge in outgoing.items()
        ]
        sources, labels, targets = np.array(edges, np.int32).reshape(-1, 3).T
        columns = {
            "sources": [sources],
            "bytes": [labels.astype(np.int16)],
            "targets": [targets],
        }
        return pa.table(
            {
                "lang": texts["lang"][:1],
                "n_bytes": np.array([len(sample)], np.int32),
                **columns,
            }
        )

    return (
        candidates.join(F.broadcast(sample_rates), "lang")
        .filter(F.col("draw") <= F.col("cutoff"))
        .select(
            "lang",
            "draw",
            F.substring("text", _excerpt_start(byte_budget), byte_budget).alias("text"),
        )
        .distinct()
        .groupBy("lang")
        .applyInArrow(train, _AUTOMATON_SCHEMA)
    )


def identify_languages(documents: DataFrame, automata: DataFrame) -> DataFrame:
    """Predict `lang_pred` for each row (doc_id, text), with its probability `score` and cost in `bits_per_byte`.

    Predictions use only the text; the ID is passed through and other columns are ignored. Ties go to the language
    that sorts first. Texts that are null or have no letters get UNDETERMINED with a score of 0, as do all texts
    if `automata` is empty.
    """
    model = documents.sparkSession.sparkContext.broadcast(
        automata.toArrow().sort_by("lang")
    )
    return documents.select(
        F.col("doc_id").cast("bigint"), valid_text(), _has_letter().alias("has_letter")
    ).mapInArrow(
        partial(_identify_batches, model=model),
        "doc_id bigint, lang_pred string, score double, bits_per_byte double",
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of them and marking the rest `held_out`."""
    documents = read_text_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(
        documents, train_languages(documents.filter(~held_out))
    ).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's transitions by byte. Paths from state 0 match exactly the substrings of `text`."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = transitions[state][byte]
        if lengths[next_state] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            lengths.append(lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == next_state:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _excerpt_start(length: int) -> Column:
    return (
        F.pmod(
            F.xxhash64("draw"), F.greatest(F.length("text") - length + 1, F.lit(1))
        ).cast("int")
        + 1
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    data, bounds = normalize_to_bytes(texts, keep_digits=False)
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != SPACE) | (data[:-1] != SPACE)
    return [
        text.tobytes().strip(b" ")
        for text in np.split(
            data[keep], lengths_to_bounds(segment_sums(keep, bounds))[1:-1]
        )
    ]


def _sample_texts(texts: pa.Array, byte_budget: int) -> bytes:
    """Sample up to `byte_budget` bytes evenly across texts, reallocating unused bytes from short texts to longer ones."""
    excerpts = []
    for i, text in enumerate(sorted(_normalize_texts(texts), key=len)):
        length = min(len(text) + 1, byte_budget // (len(texts) - i))
        start = zlib.crc32(text) % (len(text) + 2 - length)
        excerpts.append((text + b" ")[start : start + length])
        byte_budget -= length
    return b"".join(excerpts)


def _identify_batches(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    automata = model.value
    languages = np.array([*automata["lang"].to_pylist(), UNDETERMINED], object)
    for batch in slice_batches(batches, 1 << 22):
        texts = _normalize_texts(batch["text"])
        lengths = np.array([len(text) for text in texts])
        padded = b"".join(
            text + bytes([_PADDING]) * (-len(text) % BLOCK_BYTES) for text in texts
        )
        byte_matrix = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        block_bounds = lengths_to_bounds(-(-lengths // BLOCK_BYTES))

        # The last row is UNDETERMINED; it keeps the maximum cost so that any language is preferred.
        bits = np.full((len(languages), len(texts)), np.finfo(float).max)
        for i, n_bytes in enumerate(automata["n_bytes"].to_pylist()):
            edges = (
                automata[name][i].values.to_numpy()
                for name in ("sources", "bytes", "targets")
            )
            bits[i] = segment_sums(
                _count_phrases(byte_matrix, *edges), block_bounds
            ) * (np.log2(n_bytes + 1) + 8)

        is_identifiable = batch["has_letter"].to_numpy(zero_copy_only=False) & (
            len(automata) > 0
        )
        min_bits = bits.min(axis=0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(
                    languages[np.where(is_identifiable, bits.argmin(axis=0), -1)],
                    pa.string(),
                ),
                "score": is_identifiable / np.exp2(min_bits - bits).sum(axis=0),
                "bits_per_byte": pa.array(
                    min_bits / np.maximum(lengths, 1), mask=~is_identifiable
                ),
            }
        )


def _count_phrases(
    byte_matrix: np.ndarray,
    sources: np.ndarray,
    labels: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Count the phrases in each block, where row i of `byte_matrix` holds byte i of every block.

    The automaton is expanded into a dense transition table with one column per distinct sample byte, one for unseen
    bytes and one for padding. The first rows are extra restart states, one per column, meaning "a phrase has just
    started with this byte"; every missing edge leads to one. The last of them handles padding and starts no phrase.
    """
    alphabet = np.unique(labels)
    width = len(alphabet) + 2
    byte_to_column = np.full(256, width - 2, np.int32)
    byte_to_column[alphabet], byte_to_column[_PADDING] = (
        np.arange(len(alphabet)),
        width - 1,
    )

    transitions = np.tile(
        np.arange(width, dtype=np.int32) * width,
        (width + targets.max(initial=0) + 1, 1),
    )
    transitions[width + sources, byte_to_column[labels]] = (width + targets) * width
    transitions[: len(alphabet)] = transitions[
        transitions[width, : len(alphabet)] // width
    ]

    padding_state = (width - 1) * width
    states = np.full(byte_matrix.shape[1], padding_state, np.int32)
    counts = np.zeros(byte_matrix.shape[1], np.int16)
    for input_bytes in byte_matrix:
        states = transitions.take(states + byte_to_column.take(input_bytes))
        counts += states < padding_state
    return counts
