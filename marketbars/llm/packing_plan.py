"""Which lengths to put together so that windows are full.

The plan knows only how many pieces of each length there are.  Non-negative
least squares chooses how often to use each combination of two or three
lengths that fills a window; what rounding leaves over is packed greedily,
cutting a piece where nothing fits a gap.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from dataclasses import dataclass

import numpy as np

#: Combinations considered, and how many of them stay for the second, closer fit.
MOST_COMBINATIONS, MOST_KEPT = 400_000, 16_000
FIRST_STEPS, SECOND_STEPS = 40, 400


def combinations(counts: np.ndarray, window: int) -> np.ndarray:
    """Rows of three lengths in ascending order (the first may be 0) that fill the window.

    Only lengths that occur are used.  In very long windows the shortest of
    three lengths is taken from an even selection, to bound the number of rows.
    """
    occurs = counts > 0
    occurs[0] = True
    shortest = np.flatnonzero(occurs[: window // 3 + 1])
    step = -(-len(shortest) * window // (4 * MOST_COMBINATIONS))
    found = []
    for a in shortest[:: max(step, 1)]:
        b = np.arange(max(a, 1), (window - a) // 2 + 1)
        b = b[occurs[b] & occurs[window - a - b]]
        found.append(np.stack([np.full(len(b), a), b, window - a - b], axis=1))
    return np.concatenate(found)


def least_squares(combos: np.ndarray, counts: np.ndarray, steps: int, start: np.ndarray | None = None) -> np.ndarray:
    """How often to use each combination, at least 0 times, so that the lengths used come close to ``counts``.

    Accelerated projected gradient steps; the matrix of the problem has one
    row for each length and a column for each combination, and is never built.
    """
    size = len(counts)
    wanted = counts.astype(float)
    wanted[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(combos[:, i], x, size) for i in range(3))
        total[0] = 0
        return total

    def gain(r: np.ndarray) -> np.ndarray:
        return r[combos[:, 0]] + r[combos[:, 1]] + r[combos[:, 2]]

    widest = float(gain(used(np.ones(len(combos)))).max(initial=1.0))  # bounds the largest squared singular value
    x = np.zeros(len(combos)) if start is None else start
    ahead, speed = x, 1.0
    for _ in range(steps):
        new = np.maximum(ahead + gain(wanted - used(ahead)) / widest, 0)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    return x


@dataclass
class Placement:
    """Where the pieces of equal documents go.

    ``length`` tokens from ``start`` on, of the tails numbered ``low`` to
    ``high`` among those with ``source`` tokens, go to successive sequences
    from ``sequence`` on, each at ``offset``.
    """

    source: int
    low: int
    high: int
    start: int
    length: int
    sequence: int
    offset: int


class _Pool:
    """Unplaced pieces by length, as runs (source, low, number, start) of equal ones."""

    def __init__(self, counts: np.ndarray):
        self.runs = {int(n): [(int(n), 0, int(counts[n]), 0)] for n in np.flatnonzero(counts) if n}
        self.left = {n: runs[0][2] for n, runs in self.runs.items()}
        self.lengths = sorted(self.runs)

    def add(self, length: int, runs: list[tuple[int, int, int, int]]) -> None:
        if not self.left.get(length):
            insort(self.lengths, length)
        self.runs.setdefault(length, []).extend(runs)
        self.left[length] = self.left.get(length, 0) + sum(run[2] for run in runs)

    def take(self, length: int, number: int) -> list[tuple[int, int, int, int]]:
        self.left[length] -= number
        if not self.left[length]:
            self.lengths.remove(length)
        taken = []
        while number:
            source, low, n, start = self.runs[length].pop()
            if n > number:
                self.runs[length].append((source, low + number, n - number, start))
                n = number
            taken.append((source, low, n, start))
            number -= n
        return taken


def plan(counts: np.ndarray, window: int) -> tuple[list[Placement], int]:
    """Placements for ``counts[n]`` pieces of each length n below ``window``, and the number of sequences.

    Every sequence is full, but for the last tokens: they make sequences whose
    lengths are powers of two, which need no padding either.
    """
    placements: list[Placement] = []
    pool = _Pool(counts)
    sequences = 0

    def place(runs: list[tuple[int, int, int, int]], length: int, offset: int) -> None:
        sequence = sequences
        for source, low, n, start in runs:
            placements.append(Placement(source, low, low + n, start, length, sequence, offset))
            sequence += n

    combos = combinations(counts, window)
    if len(combos):
        often = least_squares(combos, counts, FIRST_STEPS)
        kept = np.sort(np.argsort(-often, kind="stable")[:MOST_KEPT])
        combos = combos[kept]
        often = least_squares(combos, counts, SECOND_STEPS, often[kept])
        # Rounding the running total keeps the number of sequences, also where all counts are below one.
        whole = np.diff(np.rint(np.cumsum(often)), prepend=0).astype(np.int64)
        for lengths, repeats in zip(combos[whole > 0].tolist(), whole[whole > 0].tolist(), strict=True):
            parts = [n for n in lengths if n]
            repeats = min(repeats, *(pool.left.get(n, 0) // parts.count(n) for n in parts))
            if repeats:
                offset = 0
                for n in parts:
                    place(pool.take(n, repeats), n, offset)
                    offset += n
                sequences += repeats

    while pool.lengths:
        parts: list[int] = []
        gap = window
        while gap and pool.lengths:
            at = bisect_right(pool.lengths, gap) - 1
            while at >= 0 and parts.count(pool.lengths[at]) >= pool.left[pool.lengths[at]]:
                at -= 1
            if at < 0:
                break
            parts.append(pool.lengths[at])
            gap -= parts[-1]
        uncut = [n for n in reversed(pool.lengths) if pool.left[n] > parts.count(n)][:1] if gap else []
        if gap and not uncut:
            break
        uses = parts + uncut
        repeats = min(pool.left[n] // uses.count(n) for n in uses)
        offset = 0
        for n in parts:
            place(pool.take(n, repeats), n, offset)
            offset += n
        for n in uncut:
            runs = pool.take(n, repeats)
            place(runs, gap, offset)
            pool.add(n - gap, [(source, low, number, start + gap) for source, low, number, start in runs])
        sequences += repeats

    last = [
        (n, source, low + i, start)
        for n in pool.lengths[::-1]
        for source, low, number, start in pool.take(n, pool.left[n])
        for i in range(number)
    ]
    total = sum(n for n, *_ in last)
    room = offset = 0
    for n, source, low, start in last:
        while n:
            if not room:
                room, offset = 1 << (total.bit_length() - 1), 0
                total -= room
                sequences += 1
            part = min(n, room)
            placements.append(Placement(source, low, low + 1, start, part, sequences - 1, offset))
            start, n, room, offset = start + part, n - part, room - part, offset + part
    return placements, sequences
