"""Two-stage suffix array construction for a single shard.

Based on Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999). A suffix is
*S-type* if it is smaller than its successor, the suffix that starts one byte later, and *L-type* otherwise. Only
S-type suffixes are sorted by comparison. Within a bucket (suffixes with the same first byte), L-type suffixes come
first and are ordered by their successors, so a left-to-right scan of the buckets induces their positions.
"""

import numpy as np

from fleetmeter.llm.arrays import lengths_to_bounds, concat_ranges

_ROW_BATCH_SIZE = 1 << 13


def build_suffix_array(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions in `starts` sorted by the first `depth` bytes of their suffixes.

    `starts` must be ascending, and each of its suffixes must be at least `depth` bytes long.
    """
    # The padding adds an S-type sentinel suffix after the text, from which the preceding ones can be induced.
    text = np.concatenate((text, np.zeros(1, np.uint8), np.full(depth, 255, np.uint8)))
    is_s_type = _is_s_type(text)
    is_requested = np.zeros(len(is_s_type), bool)
    is_requested[starts] = True
    is_included = _with_successors(is_requested, is_s_type)

    bucket_bounds = lengths_to_bounds(
        np.bincount(text[: len(is_included)][is_included], minlength=256)
    )
    suffix_array = np.empty(bucket_bounds[-1], np.int64)
    s_suffixes = np.flatnonzero(is_included & is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(_prefix_view(text, depth)[s_suffixes], kind="stable")
    ]
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffix_array[concat_ranges(bucket_bounds[1:] - s_counts, s_counts)] = s_suffixes

    _induced_sort(text, suffix_array, bucket_bounds, is_included & ~is_s_type)
    return suffix_array[is_requested[suffix_array]]


def common_prefix_lengths(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous one, up to `depth`; 0 for the first."""
    lengths = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _ROW_BATCH_SIZE):
        prefixes = (
            _prefix_view(text, depth)[suffix_array[start - 1 : start + _ROW_BATCH_SIZE]]
            .view(np.uint8)
            .reshape(-1, depth)
        )
        is_mismatch = np.ones((len(prefixes) - 1, depth + 1), bool)
        np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[:, :depth])
        lengths[start : start + _ROW_BATCH_SIZE] = is_mismatch.argmax(axis=1)
    return lengths


def _prefix_view(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a strided view whose item i is the `depth` bytes starting at position i."""
    return np.ndarray(len(text) - depth + 1, f"S{depth}", text, strides=(1,))


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Check, for each position before the last run of equal bytes, whether the next different byte is larger."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1))


def _with_successors(is_requested: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the requested positions with the successors they are induced from, through the next S-type position."""
    s_suffixes = np.flatnonzero(is_s_type)
    run_ends = np.flatnonzero(is_requested[:-1] & ~is_requested[1:])
    next_s_suffixes, first_indices = np.unique(
        s_suffixes[np.searchsorted(s_suffixes, run_ends)], return_index=True
    )
    is_included = is_requested.copy()
    is_included[
        concat_ranges(
            run_ends[first_indices] + 1, next_s_suffixes - run_ends[first_indices]
        )
    ] = True
    return is_included


def _induced_sort(
    text: np.ndarray,
    suffix_array: np.ndarray,
    bucket_bounds: np.ndarray,
    is_induced: np.ndarray,
) -> None:
    """Fill the bucket heads of `suffix_array` in place. The tails must already hold the sorted S-type suffixes."""
    next_free = bucket_bounds[:-1].copy()

    def place_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[is_induced[predecessors]]
        counts = np.bincount(text[predecessors], minlength=256)
        suffix_array[concat_ranges(next_free, counts)] = predecessors[
            np.argsort(text[predecessors], kind="stable")
        ]
        next_free[:] += counts

    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        scan_start = bucket_bounds[byte]
        # Runs of the same byte keep appending to the bucket being scanned.
        while scan_start < (scan_end := next_free[byte]):
            place_predecessors(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        place_predecessors(suffix_array[scan_start : bucket_bounds[byte + 1]])
