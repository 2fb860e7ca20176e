"""Finding and removing passages of benchmark items in training documents."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.frames import add_columns
from folio.sources.tables import read_table

WINDOW = 10
# Share of hit words from which a document is dropped instead of cut.
MAX_COVERAGE = 0.8
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Bytes after which a word ends become spaces, A-Z become lower case.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                for c in range(256))


def normal_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


class ItemAutomaton:
    """A suffix automaton over the word sequences of all items.

    It follows a text word by word and always knows the longest run of words,
    ending there, that some item contains. Each state also knows the items that
    contain its last ``window`` words, and the short items that end there.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.words = {word for state in self.next for word in state}
        self.shortest = min((min(len(words), window) for _, words in items), default=window)
        self._name_items(items)

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, before: int, word: bytes, state: int) -> int:
        """Give the shorter strings of ``state`` that ``before`` leads to a state of their own."""
        copy = self._add(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = copy
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _name_items(self, items: list[tuple[str, list[bytes]]]) -> None:
        """Note for each state the items whose window, or whole short text, ends there."""
        self.windows: dict[int, set[str]] = defaultdict(set)
        shorts: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for name, words in items:
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= self.window:
                    self.windows[self._window_state(state)].add(name)
            if len(words) < self.window:
                shorts[state].append((len(words), name))
        self.shorts: list[tuple[tuple[int, str], ...]] = [()] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            above = self.shorts[self.link[state]]
            self.shorts[state] = above + tuple(shorts[state]) if state in shorts else above

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """Follow ``word`` from a state and the length matched there."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which ``words`` lie inside an occurring window, and the items these windows are from."""
        hit, found = np.zeros(len(words), bool), set()
        known = np.zeros(len(words) + 2, np.int8)
        known[1:-1] = np.fromiter(map(self.words.__contains__, words), bool, len(words))
        edges = np.diff(known)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            state = length = 0
            for i in range(start, end):
                state, length = self.step(state, length, words[i])
                if length >= self.window:
                    hit[i + 1 - self.window:i + 1] = True
                    found |= self.windows[self._window_state(state)]
                for size, name in self.shorts[state]:
                    if size <= length:
                        hit[i + 1 - size:i + 1] = True
                        found.add(name)
        return hit, found


def item_automaton(items: DataFrame, window: int = WINDOW) -> ItemAutomaton:
    """The automaton of all items (``item_id``, ``text``).

    The test items are a published, fixed set, which doesn't grow with the
    corpus; every task holds the whole automaton.
    """
    rows = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    return ItemAutomaton(((r[0], normal_words(r[1])) for r in rows.sort("item_id", "text").collect()), window)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` (sorted ids) to ``docs``.

    A word is hit if it lies inside ``window`` consecutive words of an item, or
    inside a whole item of fewer words. Columns of these names are replaced.
    Null texts and items have no words.
    """
    automaton = item_automaton(items, window)

    def match(texts: list[str | None]) -> list[list]:
        rows = []
        for text in texts:
            words = normal_words(text)
            hit, found = automaton.match(words)
            rows.append((len(words), int(hit.sum()), sorted(found)))
        return [list(column) for column in zip(*rows)]

    return add_columns(docs, ["text"], "n_words bigint, n_hit bigint, items array<string>", match)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = find_leaks(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def cut_hits(text: str, hit: np.ndarray) -> str:
    """``text`` without its runs of hit words; what stood around a run is joined by a space."""
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    kept, end = [], 0
    for first, last in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1):
        kept.append(text[end:spans[first][0]])
        end = spans[last][1]
    return " ".join([*kept, text[end:]]).strip()


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Cut the passages of benchmark items out of ``docs``.

    A document of which ``max_coverage`` or more is hit goes altogether. Clean
    documents stay as they are. ``n_chars`` follows the text, if it is there.
    """
    automaton = item_automaton(items, window)

    def clean(texts: list[str | None]) -> list[list]:
        kept, shares = [], []
        for text in texts:
            hit, _ = automaton.match(normal_words(text))
            shares.append(float(hit.mean()) if len(hit) else 0.0)
            kept.append(cut_hits(text, hit) if hit.any() else text)
        return [kept, shares]

    cut = add_columns(docs, ["text"], "text string, _share double", clean).where(F.col("_share") < max_coverage)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_share") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)
