"""Vectorised banded alignment of many patterns, extending outwards from seed matches in a text.

Each edit widens the band by one diagonal on either side. The band stores the furthest offset
reached on each diagonal.
"""

from typing import NamedTuple

import numpy as np

_CHARS_PER_BATCH = 1 << 18


class Anchors(NamedTuple):
    """Anchor positions ``at`` in ``chars``, each within a text spanning ``[first, stop)``.

    Every text is delimited by two sentinels that never match anything it is compared with.
    """

    chars: np.ndarray
    at: np.ndarray
    first: np.ndarray
    stop: np.ndarray

    def room(self, step: int) -> np.ndarray:
        return self.stop - self.at if step > 0 else self.at - self.first


def furthest_reach(
    pattern: Anchors, text: Anchors, step: int, max_edits: int
) -> np.ndarray:
    """Return the longest aligned pattern lengths and the text lengths they consume.

    Both are indexed by edit count up to ``max_edits`` (rows) and by anchor (columns). A ``step``
    of 1 extends forwards from the anchors, and -1 extends backwards from just before them.
    """
    lengths = np.zeros((2, max_edits + 1, len(text.at)), np.int64)
    band = np.zeros((1, len(text.at)), np.int64)
    for edits in range(max_edits + 1):
        diagonals = np.arange(-edits, edits + 1)[:, None]
        if edits:
            prev_band = band
            band = np.zeros((len(diagonals), len(text.at)), np.int64)
            band[:-2] = prev_band + 1
            np.maximum(band[1:-1], prev_band + 1, out=band[1:-1])
            np.maximum(band[2:], prev_band, out=band[2:])
            np.minimum(
                band,
                np.minimum(pattern.room(step), text.room(step) - diagonals),
                out=band,
            )
        pattern_pos = pattern.at - (step < 0) + step * band
        text_pos = text.at - (step < 0) + step * (band + diagonals)
        _extend_matches(
            band.ravel(),
            pattern.chars,
            pattern_pos.ravel(),
            text.chars,
            text_pos.ravel(),
            step,
        )
        lengths[:, edits] = band.max(axis=0)
        lengths[1, edits] += band.argmax(axis=0) - edits
    return lengths


def _extend_matches(
    band: np.ndarray,
    a: np.ndarray,
    a_pos: np.ndarray,
    b: np.ndarray,
    b_pos: np.ndarray,
    step: int,
) -> None:
    """Add each cell's exact match length to ``band`` in place, comparing in growing strides."""
    active = np.flatnonzero(a.take(a_pos, mode="clip") == b.take(b_pos, mode="clip"))
    band[active] += 1
    compared = 1
    while len(active):
        stride = min(compared, 1 + _CHARS_PER_BATCH // len(active))
        offsets = step * np.arange(compared, compared + stride)[:, None]
        equal = a.take(a_pos[active] + offsets, mode="clip") == b.take(
            b_pos[active] + offsets, mode="clip"
        )
        match_lengths = np.logical_and.accumulate(equal).sum(axis=0)
        band[active] += match_lengths
        active = active[match_lengths == stride]
        compared = compared + stride
