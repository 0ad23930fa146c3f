"""Tokenize a batch of texts into 64-bit word hashes. A null text has no words."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmeter.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    mix64,
)

# Matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

_ASCII_FOLDING = bytes.maketrans(
    f"{ascii_uppercase}\t\n\v\f\r".encode(), f"{ascii_lowercase}     ".encode()
)
_ONLY_LETTERS = bytes(
    code if code > 127 or chr(code) in ascii_lowercase else SPACE for code in range(256)
)
_LETTERS_AND_DIGITS = bytes(
    code if chr(code) in digits else _ONLY_LETTERS[code] for code in range(256)
)


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 replaced, as normalize_to_bytes and hash_normalized_words require."""
    return F.make_valid_utf8("text").alias("text")


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of whitespace-delimited tokens, with A-Z lowercased, and each text's token bounds."""
    data, bounds = flatten_bytes(texts)
    return _hash_words(_translate_bytes(data, _ASCII_FOLDING), bounds)


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of alphanumeric tokens, ignoring case and punctuation, and each text's token bounds."""
    return _hash_words(*normalize_to_bytes(texts, keep_digits=True))


def normalize_to_bytes(
    texts: pa.Array, keep_digits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and replace punctuation with spaces; return the UTF-8 bytes and each text's bounds."""
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    data = _translate_bytes(
        data, _LETTERS_AND_DIGITS if keep_digits else _ONLY_LETTERS
    ).copy()
    # Also replace Latin-1 symbols (U+0080-00BF), general punctuation (U+2000-203F) and CJK punctuation (U+3000-303F).
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(
        ((data[:-1] == 0xE2) | (data[:-1] == 0xE3)) & (data[1:] == 0x80)
    )
    for symbol_starts, width in ((two_byte_starts, 2), (three_byte_starts, 3)):
        data[symbol_starts[:, None] + np.arange(width)] = SPACE
    return data, bounds


def window_hashes(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return one hash per complete sliding window, combining the words at the given ascending `offsets`."""
    n_windows = max(len(words) - offsets[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined *= HASH_MULTIPLIER
        combined += words[offset : offset + n_windows]
    return mix64(combined)


def _translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash space-delimited tokens, eight bytes at a time."""
    in_word = np.concatenate(([False], data != SPACE, [False]))
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])

    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    chunk_starts = np.repeat(starts, chunk_counts) + chunk_offsets
    excess_bits = 8 * np.maximum(chunk_starts + 8 - np.repeat(ends, chunk_counts), 0)
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )
    chunks = uint64_view[chunk_starts] << excess_bits.view(np.uint64)
    position_salts = (64 * chunk_offsets + excess_bits + 1).view(np.uint64)
    hashes = np.add.reduceat(
        mix64(chunks + position_salts * HASH_MULTIPLIER),
        lengths_to_bounds(chunk_counts)[:-1],
    )
    return hashes, np.searchsorted(starts, bounds)
