"""Passages that stand anywhere else in a corpus, found by relative Lempel-Ziv parsing.

Two equal passages share every word, so also the word sequence with the smallest
hash inside them, their anchor. The corpus is therefore cut into pieces around
anchors, and all pieces with one anchor make up a reference block. A piece is
parsed against its own block alone, as no other block can hold a copy of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.frames import add_columns, checkpointed
from folio.sources.tables import read_table

WINDOW = 35
# Words of an anchor, as a share of the window.
ANCHOR_SHARE = 3
# An anchor that occurs more often than this gives each of its windows a block of its own.
BLOCK_PIECES = 2000
# Pieces indexed at once. Blocks are never cut.
HELD_PIECES = 20_000


def text_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _sliding_least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` values in a row."""
    least, width = values, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:len(values) - span + 1], least[span - width:])


def find_anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of a text: their first windows, numbers of windows, anchors, and
    how often each anchor stands in the text.

    Windows are numbered by their first word. Neighbours with one anchor make up
    a piece, which has at most as many windows as can hold one occurrence of it.
    """
    size = max(1, window // ANCHOR_SHARE)
    span = window - size + 1
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 4
    hashes = _hashes(words)
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i:len(hashes) - size + 1 + i]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    least = _sliding_least(mixed, span)
    changes = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    runs = np.diff(np.append(changes, len(least)))
    parts = -(-runs // span)
    first = np.repeat(changes, parts) + span * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    names, times = np.unique(mixed, return_counts=True)
    return (first, np.diff(np.append(first, len(least))), least[first].view(np.int64),
            times[np.searchsorted(names, least[first])])


class ReferenceIndex:
    """The suffixes of some texts in order, to look up how far each one agrees with another."""

    def __init__(self, texts: list[np.ndarray]):
        # An end of its own behind each text keeps agreement from reaching over it.
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.starts = ends - [len(t) + 1 for t in texts]
        joined = np.concatenate([part for t in texts for part in (t, t[:1])])
        names = np.unique(joined, return_inverse=True)[1] + len(texts)
        names[ends - 1] = np.arange(len(texts))
        self.names, n = [names], len(names)
        while 1 << len(self.names) - 1 <= max(map(len, texts)):
            below, width = self.names[-1], 1 << len(self.names) - 1
            after = np.zeros(n, np.int64)
            after[:n - width] = below[width:] + 1
            self.names.append(np.unique(below * (n + len(texts) + 2) + after, return_inverse=True)[1])
        self.order = np.argsort(self.names[-1], kind="stable")
        self.rank = np.empty(n, np.int64)
        self.rank[self.order] = np.arange(n)

    def _agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            length += (self.names[level][a + length] == self.names[level][b + length]) << level
        return length

    def longest(self, places: np.ndarray) -> np.ndarray:
        """How many items from each place on also stand, in this order, at another place."""
        found = np.zeros(len(places), np.int64)
        for step in (-1, 1):
            # The two neighbours in order agree most.
            rank = self.rank[places] + step
            inside = np.flatnonzero((rank >= 0) & (rank < len(self.order)))
            found[inside] = np.maximum(found[inside], self._agreement(places[inside], self.order[rank[inside]]))
        return found


def repeated_windows(index: ReferenceIndex, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """The places of all windows that also stand elsewhere, of texts parsed from ``starts`` on.

    Each text is cut greedily into factors, the longest stretches that stand
    elsewhere. Windows inside a factor do so too. A repeated window that is in no
    factor lies across the border of just two, as the factor that starts inside
    it reaches its end at least; these windows are looked up one by one.
    """
    ends, at, before = starts + lengths, starts.copy(), np.zeros(len(starts), np.int64)
    found = []

    def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
        count = np.maximum(count, 0)
        return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())

    while len(at):
        factor = index.longest(at)
        found.append(spread(at, factor - window + 1))
        first = np.maximum(at - before, at - window + 1)
        border = spread(first, np.minimum(at, at + factor - window + 1) - first)
        found.append(border[index.longest(border) >= window])
        before = np.maximum(factor, 1)
        at = at + before
        left = at < ends
        at, before, ends = at[left], before[left], ends[left]
    return np.concatenate([np.zeros(0, np.int64), *found])


def _cut_pieces(window: int):
    """Send the pieces with wanted anchors to their blocks.

    A piece that stands in the task again is not sent again, as both are repeated;
    their spans are sent instead, to any block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[bytes, int, int] | None] = {}
        last, copies = None, 0
        for batch in batches:
            rows: list[tuple] = []
            for key, text, wanted, crowded in zip(batch.column("key").to_pylist(), batch.column("row").field("text").to_pylist(),
                                                  batch.column("anchors").to_pylist(), batch.column("crowded").to_pylist()):
                last, copies = key, copies + 1 if key == last else 1
                if copies > 2:
                    # Two copies already show that all of this text is repeated.
                    continue
                words, wanted, crowded = text_words(text), set(wanted), set(crowded)
                known: list[tuple[bytes, int, int]] = []
                for first, n, anchor, _ in zip(*(x.tolist() for x in find_anchors(words, window))):
                    if anchor not in wanted:
                        continue
                    alone = anchor in crowded
                    for start, windows in [(first + i, 1) for i in range(n)] if alone else [(first, n)]:
                        part = b" ".join(words[start:start + windows + window - 1])
                        digest = xxhash.xxh3_128_intdigest(part)
                        if digest not in seen:
                            seen[digest] = (key, start, windows)
                            rows.append(((digest >> 64) - (1 << 63) if alone else anchor, key, start, windows, part))
                            continue
                        if seen[digest]:
                            known.append(seen[digest])
                            seen[digest] = None
                        if known and known[-1][0] == key and sum(known[-1][1:]) == start:
                            known[-1] = (key, known[-1][1], known[-1][2] + windows)
                        else:
                            known.append((key, start, windows))
                rows += [(xxhash.xxh64_intdigest(span[0], span[1]) - (1 << 63), *span, None) for span in known]
            yield pa.RecordBatch.from_pylist([dict(zip(PIECES.names, r)) for r in rows], PIECES)

    return run


PIECES = pa.schema([("block", pa.int64()), ("key", pa.binary()), ("start", pa.int64()), ("windows", pa.int64()),
                    ("words", pa.binary())])
SPANS = pa.schema([("key", pa.binary()), ("start", pa.int64()), ("stop", pa.int64())])


def _parse_blocks(pieces: pa.Table, window: int) -> pa.Table:
    """The repeated spans (first word, word behind the last) of whole blocks of pieces."""
    block, words = pieces["block"].to_numpy(), pieces["words"].to_pylist()
    start, windows = pieces["start"].to_numpy(), pieces["windows"].to_numpy()
    kinds: dict[bytes, int] = {}
    for part in words:
        if part is not None:
            kinds[part] = kinds.get(part, 0) + 1
    # Pieces without words have a copy in their own task, those of one kind have one here.
    whole = np.array([part is None or kinds[part] > 1 for part in words], bool)
    firsts = {part: i for i, part in enumerate(words) if part is not None}
    crowd = dict(zip(*np.unique(block[list(firsts.values())], return_counts=True))) if firsts else {}
    # A piece alone in its block can still repeat itself, if it has several windows.
    parts = [(part, i) for part, i in firsts.items() if crowd[block[i]] > 1 or windows[i] > 1 and not whole[i]]
    rows, begins, stops = [np.flatnonzero(whole)], [start[whole]], [start[whole] + windows[whole] + window - 1]
    if parts:
        # Words count as equal within one block only.
        texts = [_hashes(part.split()) ^ np.uint64(int(block[i]) & (1 << 64) - 1) for part, i in parts]
        index, own = ReferenceIndex(texts), np.array([i for _, i in parts])
        single = np.flatnonzero(~whole[own])
        places = np.unique(repeated_windows(index, index.starts[single], np.array([len(texts[i]) for i in single], np.int64), window))
        text = np.searchsorted(index.starts, places, "right") - 1
        first = np.flatnonzero(np.append(True, np.diff(places) != 1)) if len(places) else places
        last = np.append(first[1:], len(places)) - 1 if len(places) else places
        row, shift = own[text[first]], places - index.starts[text]
        rows.append(row)
        begins.append(start[row] + shift[first])
        stops.append(start[row] + shift[last] + window)
    row = np.concatenate(rows)
    return pa.table([pieces["key"].take(pa.array(row)), pa.array(np.concatenate(begins)), pa.array(np.concatenate(stops))], SPANS)


def _find_spans(window: int):
    """Parse the blocks of a partition sorted by block, a bounded number of pieces at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n > HELD_PIECES:
                pieces = pa.Table.from_batches(held)
                cut = int(np.searchsorted(pieces["block"].to_numpy(), pieces["block"][-1].as_py()))
                if cut:
                    yield from _parse_blocks(pieces.slice(0, cut), window).to_batches()
                held = pieces.slice(cut).to_batches()
                n -= cut
        if held:
            yield from _parse_blocks(pa.Table.from_batches(held), window).to_batches()

    return run


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, anchors, counts = [], [], []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("row").field("text").to_pylist()):
                _, _, found, times = find_anchors(text_words(text), window)
                # A passage can also repeat within one piece, which then holds its anchor twice.
                names, at = np.unique(found, return_index=True)
                n = times[at]
                keys += [key] * len(names)
                anchors.append(names)
                counts.append(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(np.concatenate([np.zeros(0, np.int64), *anchors])),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], names=["key", "anchor", "n"])

    return run


def repeated_spans(keyed: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per ``key`` the ``spans`` (start, stop in words) of ``row.text`` that stand anywhere else in ``keyed``.

    Only pieces whose anchor occurs again are cut out and sent to their block.
    """
    anchors = checkpointed(keyed.mapInArrow(_anchor_rows(window), "key binary, anchor bigint, n bigint"))
    again = anchors.groupBy("anchor").agg(F.sum("n").alias("times")).where("times > 1")
    wanted = anchors.join(again, "anchor").groupBy("key").agg(
        F.collect_set("anchor").alias("anchors"),
        F.collect_set(F.when(F.col("times") > BLOCK_PIECES, F.col("anchor"))).alias("crowded"))
    pieces = keyed.join(wanted, "key").mapInArrow(_cut_pieces(window), "block bigint, key binary, start bigint, windows bigint, words binary")
    spans = (pieces.repartition("block").sortWithinPartitions("block")
             .mapInArrow(_find_spans(window), "key binary, start bigint, stop bigint"))
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop every word of ``text`` inside ``window`` words in a row that also start anywhere else.

    Adds ``n_words``, ``n_removed`` and ``kept``, the other words joined by one
    space, in place of columns of these names. All occurrences go, in one text or
    in several. A null or empty text has no words.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    # Whole rows and a key that is never null let both joins share one shuffle of the texts.
    keyed = docs.select(F.struct(*names).alias("row"), F.coalesce(F.unhex(F.md5("text")), F.lit(b"")).alias("key"))

    def cut(texts: list[str | None], spans: list[list | None]) -> list[list]:
        rows = []
        for text, found in zip(texts, spans):
            words = text_words(text)
            edges = np.zeros(len(words) + 1, np.int64)
            for span in found or ():
                edges[span["start"]] += 1
                edges[span["stop"]] -= 1
            stay = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist() if found else range(len(words))
            rows.append((len(words), len(words) - len(stay), b" ".join([words[i] for i in stay]).decode("utf-8", "surrogatepass")))
        return [list(column) for column in zip(*rows)]

    joined = keyed.join(repeated_spans(keyed, window), "key", "left").select("row.*", "spans")
    return add_columns(joined, ["text", "spans"], "n_words bigint, n_removed bigint, kept string", cut).drop("spans")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat passages of 35 words, and a digest of the others."""
    return drop_repeats(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
