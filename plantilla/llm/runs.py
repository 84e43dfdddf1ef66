"""Runs of token ids for text pieces, looked up in bulk.

Natural text repeats its pieces, so each distinct piece is encoded once and a
text is put together from stored runs with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``flat[starts[i] : starts[i] + sizes[i]]``, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


def totals(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``values``; a group may be empty."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


class PieceRuns:
    """Encodes lists of pieces; remembers about ``limit`` distinct ones.

    Common pieces turn up early, so the first ones are kept and later ones are
    forgotten after their list.  When most of a list is new, the text has changed
    and the memory starts afresh.
    """

    def __init__(self, encode_new: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 300_000):
        self.encode_new, self.limit = encode_new, limit
        self.clear()

    def clear(self) -> None:
        self.index: dict = {}
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def encode(self, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of ids of each piece."""
        rows = np.fromiter(map(self.index.get, pieces, repeat(-1)), np.int64, len(pieces))
        starts, sizes, flat = self.starts, self.sizes, self.flat
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            unknown = [pieces[i] for i in missing.tolist()]
            new = dict(zip(dict.fromkeys(unknown), range(len(starts), len(starts) + len(unknown))))
            ids, own = self.encode_new(list(new))
            starts = np.concatenate([starts, len(flat) + np.cumsum(own) - own])
            sizes, flat = np.concatenate([sizes, own]), np.concatenate([flat, ids.astype(np.uint32)])
            rows[missing] = np.fromiter(map(new.__getitem__, unknown), np.int64, len(unknown))
            if len(self.index) < self.limit:
                self.index.update(new)
                self.starts, self.sizes, self.flat = starts, sizes, flat
            elif 2 * len(missing) > len(pieces):
                self.clear()
        return gather(flat, starts[rows], sizes[rows]), sizes[rows]


def encode_texts(
    texts: Iterable[str | None], split: Callable[[str], list], runs: PieceRuns, at_once: int = 250_000
) -> Iterator[np.ndarray]:
    """Ids of each text, in order.  Texts are taken together until they have
    ``at_once`` pieces, which bounds memory whatever their number."""
    pieces: list = []
    counts: list[int] = []

    def flush() -> Iterator[np.ndarray]:
        ids, sizes = runs.encode(pieces)
        yield from np.split(ids, np.cumsum(totals(sizes, np.array(counts)))[:-1])

    for text in texts:
        own = split(text) if text else []
        pieces += own
        counts.append(len(own))
        if len(pieces) >= at_once:
            yield from flush()
            pieces, counts = [], []
    if counts:
        yield from flush()
