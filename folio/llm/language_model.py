"""Scoring texts with a trigram model kept in Elias-Fano tries.

The words of all training texts are counted in Spark. Each segment of the
contexts, single words and word pairs, becomes a small trie: contexts, pointers
to their followers, and the followers, each with its smoothed probability in a
byte. Executors map the segments into memory from the shared checkpoint folder;
only tables to search them by, of a fifth of their size, take heap.
"""

from __future__ import annotations

import functools
import mmap
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.elias_fano import EliasFano, encode, pack, quantise, quantised, unpack
from folio.llm.frames import add_columns, checkpoint_folder, in_fold
from folio.sources.tables import read_table

# The end of a text is a word of its own; this byte occurs in no UTF-8 text.
END = b"\xff"
DISCOUNT = 0.75
# Words that a counting task holds before it hands their pairs and triples on.
HELD_WORDS = 1 << 22
# Low bits of a word pair's hash that are left out, to keep the tries small.
PAIR_SHIFT = np.uint64(16)
SHIFTS = {"words": np.uint64(0), "pairs": PAIR_SHIFT}


def word_hashes(texts: list[str | None]) -> np.ndarray:
    """The hashes of the words of all texts, each text followed by END."""
    joined = b"".join(t.encode("utf-8", "surrogatepass").lower() + b" \xff " if t else b"\xff " for t in texts)
    words = joined.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


END_HASH = np.uint64(xxhash.xxh64_intdigest(END))


def _summed(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order of context and word, with their counts."""
    order = np.lexsort((word, context))
    context, word, n = context[order], word[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], (context[1:] != context[:-1]) | (word[1:] != word[:-1]))))
    return context[first], word[first], np.add.reduceat(n, first)


def _segment_of(context: np.ndarray, segments: int) -> np.ndarray:
    return ((context >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each two words in a row, of which the lowest bits are 0."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)) >> PAIR_SHIFT << PAIR_SHIFT


def _contexts(context: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Code distinct rising contexts by their distance from the first one."""
    return {f"{name}.base": context[:1], **encode((context - context[:1]) >> SHIFTS[name], f"{name}.contexts")}


def _count_followers(segments: int):
    """Count what follows words and word pairs in a task, and hand it on by segment of these contexts."""
    def flush(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words = np.concatenate([np.concatenate(([END_HASH], part)) for part in held])
        follows = np.ones(len(words), bool)
        follows[np.cumsum([0, *(len(part) + 1 for part in held[:-1])])] = False
        second = np.flatnonzero(follows)
        third = second[words[second - 1] != END_HASH]
        rows: list[dict[str, np.ndarray]] = [{} for _ in range(segments)]
        for name, at, context in (("words", second, words[second - 1]),
                                  ("pairs", third, pair_hashes(words[third - 2], words[third - 1]))):
            if not len(at):
                continue
            context, word, n = _summed(context, words[at].astype(np.uint32), np.ones(len(at), np.int64))
            cuts = np.searchsorted(_segment_of(context, segments), np.arange(segments + 1))
            for row, a, b in zip(rows, cuts, cuts[1:]):
                if a < b:
                    names, sizes = np.unique(context[a:b], return_counts=True)
                    row |= {**_contexts(names, name), f"{name}.sizes": sizes.astype(np.min_scalar_type(sizes.max())),
                            f"{name}.word": word[a:b], f"{name}.n": n[a:b].astype(np.min_scalar_type(n[a:b].max()))}
        found = [(segment, pack(row)) for segment, row in enumerate(rows) if row]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in found]), pa.array([r[1] for r in found])],
                                         names=["segment", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                held.append(word_hashes(batch.column(0).slice(start, 512).to_pylist()))
                if sum(map(len, held)) >= HELD_WORDS:
                    yield from flush(held)
                    held = []
        if held:
            yield from flush(held)

    return run


class Level:
    """Contexts of one length and what follows them, read in place."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.arrays, self.name = arrays, name
        self.base, self.shift = arrays[f"{name}.base"], SHIFTS[name]
        self.contexts, self.pointers, self.followers = (
            EliasFano(arrays, f"{name}.{part}") for part in ("contexts", "pointers", "followers"))

    def find(self, contexts: np.ndarray) -> np.ndarray:
        """Each context's place, or -1 for an unknown one."""
        wanted = (np.maximum(contexts, self.base) - self.base) >> self.shift
        place = self.contexts.successor(wanted)
        inside = np.minimum(place, self.contexts.n - 1)
        return np.where((place < self.contexts.n) & (contexts >= self.base) & (self.contexts[inside] == wanted), place, -1)

    def totals(self, places: np.ndarray) -> np.ndarray:
        """How often the contexts at some places occur."""
        return self.arrays[f"{self.name}.totals"][places].astype(np.int64)

    def follow(self, places: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' own probabilities, and the share that each context leaves to shorter ones."""
        start, stop = (self.pointers[places + i].astype(np.int64) for i in (0, 1))
        wanted = words.astype(np.uint32).astype(np.uint64) + np.uint64(1)
        wanted[start > 0] += self.followers[start[start > 0] - 1]
        found = self.followers.successor(wanted)
        hit = np.flatnonzero(found < stop)
        hit = hit[self.followers[found[hit]] == wanted[hit]]
        own = np.zeros(len(places))
        own[hit] = quantised(self.arrays, f"{self.name}.own", found[hit])
        return own, quantised(self.arrays, f"{self.name}.rest", places)


def _level(parts: list[dict[str, np.ndarray]], name: str) -> tuple[dict[str, np.ndarray], int, int]:
    """Merge counts into the arrays of a :class:`Level`; also its contexts and their occurrences."""
    parts = [p for p in parts if f"{name}.base" in p]
    if not parts:
        return {}, 0, 0
    names = [(EliasFano(p, f"{name}.contexts")[np.arange(len(p[f"{name}.sizes"]))] << SHIFTS[name]) + p[f"{name}.base"]
             for p in parts]
    context, word, n = _summed(np.concatenate([np.repeat(c, p[f"{name}.sizes"]) for c, p in zip(names, parts)]),
                               np.concatenate([p[f"{name}.word"] for p in parts]),
                               np.concatenate([p[f"{name}.n"].astype(np.int64) for p in parts]))
    first = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1])))
    pointers = np.append(first, len(n))
    # Siblings rise by themselves; the last one of the context before is added to let all of them rise.
    ids = word.astype(np.uint64) + np.uint64(1)
    before = np.concatenate(([0], np.cumsum(ids[pointers[1:] - 1])[:-1])).astype(np.uint64)
    kinds, totals = np.diff(pointers), np.add.reduceat(n, first)
    level = {**_contexts(context[first], name), **encode(pointers, f"{name}.pointers"),
             **encode(ids + np.repeat(before, kinds), f"{name}.followers"),
             **quantise((n - DISCOUNT) / np.repeat(totals, kinds), f"{name}.own"),
             **quantise(DISCOUNT * kinds / totals, f"{name}.rest")}
    if name == "words":
        level[f"{name}.totals"] = totals.astype(np.min_scalar_type(totals.max()))
    return level, len(first), int(n.sum())


def _build_segment(folder: str):
    """Turn the counts of one segment into its trie, a file of its own in the shared ``folder``."""
    def build(rows: pa.Table) -> pa.Table:
        parts = [unpack(np.frombuffer(r, np.uint8)) for r in rows["counts"].to_pylist()]
        words, types, tokens = _level(parts, "words")
        trie = pack(words | _level(parts, "pairs")[0])
        # A repeated task writes another file, so none is ever read half written.
        name = uuid.uuid4().hex
        store, place = FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        with store.open_output_stream(f"{place}/{name}") as file:
            file.write(trie)
        return pa.table({"segment": [rows["segment"][0].as_py()], "types": [types], "tokens": [tokens], "file": [name]})

    return build


@functools.lru_cache(maxsize=1)
def _mapped(folder: str, files: tuple[tuple[int, str], ...]) -> dict[int, dict[str, Level]]:
    """Map the segments of a model into memory, once in each Python worker.

    Files of a mounted folder are mapped where they are, others from a copy.
    """
    tries = {}
    store, place = FileSystem.from_uri(folder)
    for segment, name in files:
        if isinstance(store, LocalFileSystem):
            file = open(f"{place}/{name}", "rb")
        else:
            file = tempfile.TemporaryFile()
            with store.open_input_stream(f"{place}/{name}") as source:
                while part := source.read(1 << 24):
                    file.write(part)
            file.flush()
        with file:
            # Without a file descriptor for each map, a model can have any number of segments.
            arrays = unpack(np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False), np.uint8))
        tries[segment] = {level: Level(arrays, level) for level in SHIFTS if f"{level}.base" in arrays}
    return tries


class TrigramModel:
    """Interpolated trigrams and bigrams with absolute discounting over add-one single words.

    Each stored probability, and each share left to shorter contexts, is rounded
    to one of 256 levels of its segment, by a factor of at most the 254th root
    of the range they span. Counts of single words are exact.
    """

    def __init__(self, folder: str, files: tuple[tuple[int, str], ...], segments: int, tokens: int, types: int):
        self.folder, self.files, self.segments, self.tokens, self.types = folder, files, segments, tokens, types

    def _follow(self, level: str, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`Level.follow` over all segments, for rising ``contexts``; unknown ones leave all to shorter ones."""
        own, rest = np.zeros(len(contexts)), np.ones(len(contexts))
        cuts = np.searchsorted(_segment_of(contexts, self.segments), np.arange(self.segments + 1))
        for segment, trie in _mapped(self.folder, self.files).items():
            a, b = cuts[segment], cuts[segment + 1]
            if a < b and level in trie:
                place = trie[level].find(contexts[a:b])
                known = np.flatnonzero(place >= 0)
                own[a + known], rest[a + known] = trie[level].follow(place[known], words[a + known])
        return own, rest

    def _counts(self, names: np.ndarray) -> np.ndarray:
        """How often each of some rising words occurs."""
        count = np.zeros(len(names), np.int64)
        cuts = np.searchsorted(_segment_of(names, self.segments), np.arange(self.segments + 1))
        for segment, trie in _mapped(self.folder, self.files).items():
            a, b = cuts[segment], cuts[segment + 1]
            if a < b and "words" in trie:
                place = trie["words"].find(names[a:b])
                known = np.flatnonzero(place >= 0)
                count[a + known] = trie["words"].totals(place[known])
        return count

    def score(self, texts: list[str | None]) -> list[list]:
        """Per text: words and end, those known, log10 probability of its single words and of the whole."""
        words = word_hashes(texts)
        names, at = np.unique(words, return_inverse=True)
        ends = np.flatnonzero(words == END_HASH)
        before = np.concatenate(([np.searchsorted(names, END_HASH)], at[:-1]))
        count = self._counts(names)
        single = (count + 1) / (self.tokens + self.types + 1)
        pairs, which = np.unique(before << 32 | at, return_inverse=True)
        first, second = pairs >> 32, pairs & 0xFFFFFFFF
        own, rest = self._follow("words", names[first], names[second])
        whole = (own + rest * single[second])[which]
        # The first word of a text has only the end before it, all others have a pair of words.
        third = np.flatnonzero(names[before] != END_HASH)
        contexts = pair_hashes(names[before[third - 1]], names[before[third]])
        order = np.argsort(contexts)
        third = third[order]
        own, rest = self._follow("pairs", contexts[order], words[third])
        whole[third] = own + rest * whole[third]
        starts = np.concatenate(([0], ends[:-1] + 1))
        return [(ends - starts + 1).tolist(), np.add.reduceat((count > 0)[at].astype(np.int64), starts).tolist(),
                np.add.reduceat(np.log10(single)[at], starts).tolist(), np.add.reduceat(np.log10(whole), starts).tolist()]


def train_trigrams(docs: DataFrame) -> TrigramModel:
    """Count what follows all words and word pairs of ``docs`` and build the model's segments.

    There are as many segments as shuffle partitions, so a task builds one. They
    are written to the shared checkpoint folder, which PyArrow must be able to
    open on the executors, and are read from there.
    """
    spark = docs.sparkSession
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = docs.select("text").mapInArrow(_count_followers(segments), "segment bigint, counts binary")
    folder = f"{checkpoint_folder(spark)}/trigrams-{uuid.uuid4().hex}"
    built = counts.groupBy("segment").applyInArrow(
        _build_segment(folder), "segment bigint, types bigint, tokens bigint, file string").collect()
    return TrigramModel(folder, tuple(sorted((r["segment"], r["file"]) for r in built)), segments,
                        sum(r["tokens"] for r in built), sum(r["types"] for r in built))


def score_texts(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to ``docs``.

    Columns of these names are replaced. A null or empty text is its end alone.
    Without training texts every word is equally unknown.
    """
    return add_columns(docs, ["text"], "n_tokens bigint, n_known bigint, base_score double, score double", model.score)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    docs, held_out = read_table(spark, root, "documents"), in_fold("doc_id", 7, 2)
    model = train_trigrams(docs.where(~held_out))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
