"""Words of many texts at once, as Arrow arrays and integer codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class Words:
    """The words of some texts: maximal stretches of bytes that ``gap`` does not mark.

    ``data`` holds the UTF-8 bytes of the texts and ``offsets`` where each one
    starts, the first at 0. Words never cross texts. ``ends`` and ``starts``
    are byte positions, ``bounds`` the first word of every text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, gap: np.ndarray):
        ink = ~gap[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = ink
        after = np.append(ink, False)
        edges = np.zeros(len(data) + 1, bool)
        edges[offsets] = True
        self.starts = np.flatnonzero(after & (~before | edges))
        self.ends = np.flatnonzero(before & (~after | edges))
        self.bounds = np.searchsorted(self.starts, offsets)
        self._ink = data[ink]

    def __len__(self) -> int:
        return len(self.starts)

    def array(self) -> pa.LargeStringArray:
        """All words in order."""
        offsets = np.zeros(len(self) + 1, np.int64)
        np.cumsum(self.ends - self.starts, out=offsets[1:])
        return pa.LargeStringArray.from_buffers(len(self), pa.py_buffer(offsets), pa.py_buffer(self._ink))

    def coded(self) -> tuple[np.ndarray, pa.LargeStringArray]:
        """A number from 0 for every word, equal for equal words, and the words so numbered."""
        coded = self.array().dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary

    def joined(self, kept: np.ndarray) -> pa.LargeStringArray:
        """Every text again, as those of its words that ``kept`` marks, joined by one space."""
        sizes = self.ends - self.starts
        row = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))[kept]
        last = np.ones(len(row), bool)
        last[:-1] = row[1:] != row[:-1]
        widths = sizes[kept] + ~last
        out = np.full(widths.sum(), 32, np.uint8)
        shift = np.cumsum(widths) - widths - (np.cumsum(sizes[kept]) - sizes[kept])
        ink = self._ink if kept.all() else self._ink[np.repeat(kept, sizes)]
        out[np.arange(len(ink)) + np.repeat(shift, sizes[kept])] = ink
        offsets = np.zeros(len(self.bounds), np.int64)
        offsets[1:] = np.cumsum(np.bincount(row, widths, len(self.bounds) - 1))
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(out))
