"""Content-defined anchors (minimizers): identical byte windows always select the same relative position."""

from dataclasses import dataclass

import numpy as np

from fieldcast.llm.text import lengths_to_offsets, concat_ranges, run_starts

_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    return values


def _hash_windows(data: bytes, start: int, count: int, size: int) -> np.ndarray:
    """Hash `count` sliding windows of `size` bytes, beginning at offset `start`."""
    width = min(size, 8)
    words = np.ndarray(count + size - width, "<u8", data, start, (1,)) & np.uint64(
        (1 << 8 * width) - 1
    )
    return _mix_bits(
        _widen_windows(words, width, size, lambda left, right: _mix_bits(left) + right)
    )


@dataclass(frozen=True)
class Anchors:
    """Anchors for a batch of texts concatenated in `data`.

    A window's anchor is its leftmost `anchor_size`-byte substring with the minimum hash. Anchor `i` is at
    `position[i]` and is shared by the windows starting at offsets `first[i]` through `last[i]`.
    """

    data: bytes
    text_starts: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], window_size: int, anchor_size: int) -> "Anchors":
        """Compute anchors for all windows that do not cross a text boundary, in cache-sized blocks."""
        lengths = np.array([len(text) for text in texts], np.int64)
        text_starts = lengths_to_offsets(lengths)
        tail_lengths = np.minimum(lengths, window_size - 1)
        data = b"".join([*texts, bytes(window_size + 8)])
        crosses_boundary = np.zeros(text_starts[-1] + 1, bool)
        crosses_boundary[
            concat_ranges(text_starts[1:] - tail_lengths, tail_lengths)
        ] = crosses_boundary[-1] = True
        blocks = []
        for start in range(0, len(crosses_boundary), _BLOCK_WINDOWS):
            is_invalid = crosses_boundary[start : start + _BLOCK_WINDOWS]
            hashes = _hash_windows(
                data, start, len(is_invalid) + window_size - anchor_size, anchor_size
            )
            sort_keys = hashes & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            argmin = (
                _widen_windows(sort_keys, 1, window_size - anchor_size + 1, np.minimum)
                & _POSITION_MASK
            ).view(np.int64)
            runs = run_starts(argmin, is_invalid)
            blocks.append(
                (
                    np.where(is_invalid[runs], -1, start + argmin[runs]),
                    hashes[argmin[runs]],
                    start + runs,
                )
            )
        position, hashes, first = map(np.concatenate, zip(*blocks))
        runs = run_starts(position)
        is_valid_run = position[runs[:-1]] >= 0
        idx = runs[:-1][is_valid_run]
        next_idx = runs[1:][is_valid_run]
        return cls(
            data,
            text_starts,
            position[idx],
            hashes[idx].view(np.int64),
            first[idx],
            first[next_idx] - 1,
        )

    @property
    def text(self) -> np.ndarray:
        """Index of the text that contains each anchor."""
        return np.searchsorted(self.text_starts, self.first, "right") - 1
