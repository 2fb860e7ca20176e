"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.components import connected_components
from folio.llm.frames import add_columns, checkpointed
from folio.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Shingles whose bits are counted at once, and fingerprints on a side of a tile.
PIECE = 1 << 14
TILE = 1 << 10


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is
    set if more than half of the shingles' hashes have it. A text with fewer
    words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    last = min(shingle_words, len(words)) - 1
    pieces = map(joined.__getitem__, map(slice, starts[:n].tolist(), (ends[last:] - 1).tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, PIECE):
        bits = np.unpackbits(hashes[i:i + PIECE].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def _join_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of linked positions; ``root`` always points to a group's first position."""
    while True:
        left, right = root[left], root[right]
        apart = left != right
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root[:] = root[root]


def link_tiles(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Compare all ``prints`` (unsigned, distinct) and return each one's group as a position.

    They are put in order of population count and cut into tiles. Two tiles are
    compared by exclusive-or and bit count unless their population counts are
    further apart than ``max_distance``, when no pair can be that close.
    """
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(np.int64)
    root = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        rows = prints[i:i + TILE]
        most = ones[i:i + TILE][-1]
        for j in range(i, len(prints), TILE):
            if ones[j] - most > max_distance:
                break
            near = np.bitwise_count(rows[:, None] ^ prints[None, j:j + TILE]) <= max_distance
            a, b = np.nonzero(near)
            _join_roots(root, a + i, b + j)
    groups = np.empty_like(root)
    groups[order] = order[root]
    return groups


def _bucket_links(max_distance: int):
    def run(buckets: list[list[int]]) -> list[list]:
        links = []
        for bucket in buckets:
            prints = np.array(bucket, np.int64)
            groups = link_tiles(prints.view(np.uint64), max_distance)
            links.append([{"a": int(prints[i]), "b": int(prints[g])} for i, g in enumerate(groups) if i != g])
        return [links]
    return run


def near_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Link distinct values of ``fingerprint`` that differ in at most ``max_distance`` bits.

    The 64 bits are cut into ``max_distance + 2`` blocks. Two values that close
    agree in at least two blocks, so only values that share a pair of blocks are
    compared, in tiles. Returns links that connect exactly the same groups.
    """
    cuts = [64 * i // (max_distance + 2) for i in range(max_distance + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(signed)))).alias("key")
    buckets = (prints.select("fingerprint", keys).groupBy("key")
               .agg(F.collect_list("fingerprint").alias("bucket")).where(F.size("bucket") > 1).select("bucket"))
    found = add_columns(buckets, ["bucket"], "links array<struct<a: bigint, b: bigint>>", _bucket_links(max_distance))
    return found.select(F.explode("links").alias("l")).select("l.a", "l.b").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    The component is the smallest key reachable over links between fingerprints
    that differ in at most ``max_distance`` bits. Texts without words share the
    fingerprint 0 and so link to each other. Equal fingerprints are joined
    before any comparison, so groups of copies cost one comparison.
    """
    def prints(texts: list[str | None]) -> list[list[int]]:
        return [[fingerprint(t, shingle_words) for t in texts]]

    marked = checkpointed(add_columns(docs.select(key, "text"), ["text"], "fingerprint bigint", prints).drop("text"))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min(key).alias("_first")))
    groups = connected_components(near_prints(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = linked.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = linked.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near-duplicates."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the document with the smallest key of each group of near-duplicates.

    Of rows that repeat this key one stays. Rows without a key all stay, as no
    group can name them.
    """
    kept = near_duplicates(docs, key).where(F.col(key) == F.col("component_id")).select(key).distinct()
    return docs.join(kept, key, "left_semi").dropDuplicates([key]).unionByName(docs.where(F.col(key).isNull()))
