"""Stretches of text that repeat themselves, found with a dictionary of basic factors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from folio.llm.frames import add_columns

# A run holds its period at least so often and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6


class FactorDictionary:
    """Names for all factors of a sequence whose length is a power of two; equal factors share a name.

    Longer factors are left out from the first length at which none occurs twice.
    """

    def __init__(self, items: np.ndarray):
        self.n = len(items)
        self.names = [items]
        while (length := 1 << len(self.names)) <= self.n:
            below = self.names[-1]
            pairs = below[:self.n - length + 1] * self.n + below[length // 2:]
            kinds, names = np.unique(pairs, return_inverse=True)
            if len(kinds) == len(names):
                break
            self.names.append(names)

    def successors(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where factors of a length occur again, and how far on the next occurrence starts."""
        order = np.argsort(self.names[level], kind="stable")
        again = np.flatnonzero(np.diff(self.names[level][order]) == 0)
        return order[again], order[again + 1] - order[again]

    def extend(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many items agree from each ``left`` and ``right`` on, forwards or (``step`` -1) before them."""
        agreed = np.zeros(len(left), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names, length = self.names[level], 1 << level
            a, b = ((p + agreed if step > 0 else p - agreed - length) for p in (left, right))
            same = (a >= 0) & (b < len(names))
            same[same] = names[a[same]] == names[b[same]]
            agreed += length * same
        return agreed


def find_runs(words: list, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs as rows of start, length and smallest period, in order of start and period.

    A run is a stretch in which items one period apart are the same, which no
    neighbour continues, of at least ``min_repeats`` (3 or more) periods and
    ``min_words`` items. For each factor length, occurrences that follow within
    twice the length propose their distance as a period. Neighbouring ones with
    one distance form a progression, of which the first is extended both ways.
    """
    last = {word: i for i, word in enumerate(words)}
    factors = FactorDictionary(np.fromiter(map(last.__getitem__, words), np.int64, len(words)))
    found = []
    for level in range(len(factors.names)):
        start, period = factors.successors(level)
        near = period <= 2 << level
        if not near.any():
            continue
        start, period = start[near], period[near]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        first = np.ones(len(start), bool)
        first[1:] = (np.diff(start) != 1) | (np.diff(period) != 0)
        start, period = start[first], period[first]
        begin = start - factors.extend(start, start + period, -1)
        end = start + period + factors.extend(start, start + period, 1)
        long = end - begin >= np.maximum(min_words, min_repeats * period)
        found.append(np.column_stack([begin, end - begin, period])[long])
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    # Multiples of a period span the same stretch; the smallest stands first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list, runs: np.ndarray) -> list:
    """``words`` with only the first period of each run."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def periodic_runs(docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``, in place of columns of these names.

    ``runs`` lists the periodic runs of the text's words (see :func:`find_runs`)
    and ``collapsed`` is the text with one period of each, its words joined by
    one space. Words are separated by ASCII white space. A null or empty text
    has no runs and collapses to an empty one.
    """
    def run(texts: list[str | None]) -> list[list]:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            runs = find_runs(words, min_repeats, min_words)
            kept = collapse(words, runs) if len(runs) else words
            rows.append(([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()], b" ".join(kept).decode()))
        return [list(column) for column in zip(*rows)]

    return add_columns(docs, ["text"], "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", run)
