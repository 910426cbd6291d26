"""Task-local steps of the depth-limited suffix sort.

A *window* is the first ``depth`` bytes of a suffix. Its *anchor* (minimizer) is the substring whose
leading bytes have the lowest hash, so identical windows have identical anchors at the same offset.
Consecutive windows usually share an anchor; they form a *run*, whose bytes are stored only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_DIGIT_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = 24
_WINDOWS_PER_CHUNK = 1 << 18


def anchor_bytes(depth: int) -> int:
    """Return the anchor length. Longer anchors collide less often but produce shorter runs."""
    return max(1, depth // 4)


def _radix_digits(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a big-endian integer."""
    return np.ndarray(len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=1)


def _first_bytes(digits: np.ndarray, num_bytes: int) -> np.ndarray:
    return digits.astype(np.uint64) >> (8 * max(0, _DIGIT_BYTES - num_bytes))


def _anchor_positions(data: bytes, depth: int) -> np.ndarray:
    """Return the start position of each window's anchor, choosing the leftmost on ties."""
    anchor_length = anchor_bytes(depth)
    prefixes = _first_bytes(
        _radix_digits(data)[: len(data) - anchor_length + 1], anchor_length
    )
    hashes = (
        (prefixes ^ (prefixes >> 29)) * _HASH_MULTIPLIER
        >> _POSITION_BITS
        << _POSITION_BITS
    )
    rolling_min = hashes | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    num_candidates = depth - anchor_length + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return (rolling_min & ((1 << _POSITION_BITS) - 1)).view(np.int64)


def split_into_runs(text: bytes, depth: int) -> tuple[list[tuple], list[tuple]]:
    """Return a text's distinct runs ``(start, windows, offset, bucket)`` and duplicate-run ranges.

    ``offset`` is the anchor's position in the run's first window, and ``bucket`` is its hash. Runs
    repeated within the text are deduplicated here, so periodic text does not yield a run per byte.
    """
    runs = []
    repeated_ranges = []
    anchor_length = anchor_bytes(depth)
    for chunk_start in range(0, len(text) - depth + 1, _WINDOWS_PER_CHUNK):
        chunk = text[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + depth - 1]
        anchors = _anchor_positions(chunk, depth)
        starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        seen, ranges = {}, []
        for start, end, anchor_pos in zip(
            starts, [*starts[1:], len(anchors)], anchors[starts].tolist()
        ):
            content = chunk[start : end + depth - 1]
            first_start = seen.setdefault(content, start)
            if first_start == start:
                bucket = (
                    xxhash.xxh3_64_intdigest(
                        chunk[anchor_pos : anchor_pos + anchor_length]
                    )
                    >> 1
                )
                runs.append(
                    (chunk_start + start, end - start, anchor_pos - start, bucket)
                )
            else:
                ranges += [
                    (chunk_start + pos, chunk_start + pos + len(content))
                    for pos in (first_start, start)
                ]
        repeated_ranges += merge_ranges(ranges)
    return runs, repeated_ranges


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share their first ``depth`` bytes with another in the same bucket.

    Uses a most-significant-digit radix sort. Each pass sorts the tied groups by their next digit
    and drops any suffix that has become unique.
    """
    order = np.argsort(buckets)
    suffixes = suffixes[order]
    buckets = buckets[order]
    digits = _radix_digits(data)
    is_group_start = np.ones(len(suffixes), bool)
    is_group_start[1:] = buckets[1:] != buckets[:-1]
    for byte_offset in range(0, depth, _DIGIT_BYTES):
        digit = _first_bytes(digits[suffixes + byte_offset], depth - byte_offset)
        differs = (digit[1:] != digit[:-1]) & ~is_group_start[1:]
        if differs.any():
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[1:][differs]] = True
            to_sort = np.flatnonzero(needs_sort[group_ids])
            order = to_sort[np.lexsort((digit[to_sort], group_ids[to_sort]))]
            suffixes[to_sort], digit[to_sort] = suffixes[order], digit[order]
            is_group_start[1:] |= digit[1:] != digit[:-1]
        is_tied = ~is_group_start
        is_tied[:-1] |= ~is_group_start[1:]
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes


def find_repeated_ranges(runs: pa.Table, depth: int) -> Iterator[tuple[int, int, int]]:
    """Sort the suffixes in ``runs`` and yield ``(row, start, end)`` ranges of repeated windows.

    ``runs`` must contain complete buckets. Positions are relative to the start of that row's run.
    Identical runs are sorted only once.
    """
    encoded = runs["content"].combine_chunks().dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    contents = encoded.dictionary.to_pylist()
    _, first_rows, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    for row in np.flatnonzero(counts[content_ids] > 1).tolist():
        yield row, 0, len(contents[content_ids[row]])

    lengths = np.array([len(content) for content in contents])
    run_starts = np.cumsum(lengths) - lengths
    window_counts = lengths - depth + 1
    pos_in_run = np.arange(window_counts.sum()) - np.repeat(
        np.cumsum(window_counts) - window_counts, window_counts
    )
    anchor_ids = np.unique(runs["bucket"].to_numpy()[first_rows], return_inverse=True)[
        1
    ]
    first_buckets = anchor_ids * depth + runs["offset"].to_numpy()[first_rows]
    suffixes = np.repeat(run_starts, window_counts) + pos_in_run
    buckets = np.repeat(first_buckets, window_counts) - pos_in_run
    tied = np.sort(find_tied_suffixes(b"".join(contents), suffixes, buckets, depth))

    tied_content_ids = np.searchsorted(run_starts, tied, "right") - 1
    range_starts = np.flatnonzero(
        (np.diff(tied, prepend=-2) > 1) | (np.diff(tied_content_ids, prepend=-1) > 0)
    )
    for start_idx, end_idx in zip(
        range_starts.tolist(), [*range_starts[1:].tolist(), len(tied)]
    ):
        start = int(tied[start_idx] - run_starts[tied_content_ids[start_idx]])
        yield int(
            first_rows[tied_content_ids[start_idx]]
        ), start, start + end_idx - start_idx + depth - 1
