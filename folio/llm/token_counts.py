"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves where white space follows another character; the
tokenizer never joins the two, so the leaves' token counts add up to the
text's. The counts stand in a segment tree. An edit encodes only the leaves it
touches, with as much context as keeps their borders valid, and updates the
sums above them.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterable

import tiktoken
from pyspark.sql import DataFrame, SparkSession

from folio.llm.frames import add_columns
from folio.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
BORDER = re.compile(r"\S(?=\s)")

Edit = tuple[int, int, str]


@functools.cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_counter(path: str) -> Callable[[str], int]:
    """Counts the tokens of a text with the rank file at ``path``."""
    return lambda text: len(_encoding(path).encode_ordinary(text))


def leaves(text: str) -> list[str]:
    """Cut ``text`` at white space into leaves of at least LEAF_CHARS characters, where it has any."""
    cuts, start = [0], 0
    while found := BORDER.search(text, start + LEAF_CHARS - 1):
        start = found.end()
        cuts.append(start)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class TokenTree:
    """The leaves of one text under a tree of their lengths and token counts."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.encoded_chars = count, 0
        self._plant(leaves(text), None)

    def _plant(self, parts: list[str], counts: list[int] | None) -> None:
        self.parts = parts
        self.base = 1 << max(0, len(parts) - 1).bit_length()
        counts = counts if counts is not None else [self._encode(p) for p in parts]
        empty = [0] * (self.base - len(parts))
        self.tokens = [0] * self.base + counts + empty
        self.chars = [0] * self.base + [len(p) for p in parts] + empty
        for node in range(self.base - 1, 0, -1):
            self._sum(node)

    def _encode(self, text: str) -> int:
        self.encoded_chars += len(text)
        return self.count(text)

    def _sum(self, node: int) -> None:
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.parts)

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and the position where it starts."""
        node, start = 1, 0
        while node < self.base:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.base, start

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``stop``."""
        first, before = self.find(start)
        last, after = self.find(max(start, stop - 1))
        head = self.parts[first][:start - before]
        tail = self.parts[last][stop - after:]
        region = head + new + tail
        while first and not (region and region[0].isspace() and self.parts[first - 1][-1:].strip()):
            first -= 1
            region = self.parts[first] + region
        while last + 1 < len(self.parts) and not (region[-1:].strip() and self.parts[last + 1][:1].isspace()):
            last += 1
            region += self.parts[last]
        self._set(first, last, region)

    def _set(self, first: int, last: int, region: str) -> None:
        if len(region) > 4 * LEAF_CHARS * (last - first + 1):
            parts = leaves(region)
            counts = self.tokens[self.base:self.base + len(self.parts)]
            counts[first:last + 1] = [self._encode(p) for p in parts]
            self._plant([*self.parts[:first], *parts, *self.parts[last + 1:]], counts)
            return
        for leaf in range(first, last + 1):
            self.parts[leaf] = region if leaf == first else ""
            self.tokens[self.base + leaf] = self._encode(region) if leaf == first and region else 0
            self.chars[self.base + leaf] = len(self.parts[leaf])
        nodes = {(self.base + leaf) // 2 for leaf in range(first, last + 1)}
        while nodes - {0}:
            for node in nodes - {0}:
                self._sum(node)
            nodes = {node // 2 for node in nodes}

    def apply(self, edits: Iterable[Edit]) -> None:
        """Apply edits that don't overlap, given in positions of the text before any of them."""
        for start, stop, new in sorted(edits, reverse=True):
            self.replace(start, stop, new)


# Runs of digits with common separators (card, phone and address numbers), and long hexadecimal keys.
PRIVATE = re.compile(r"\b[0-9a-f]{32,}\b|\b\d[\d.\- ]{7,}\d\b")


def redactions(text: str) -> list[Edit]:
    """Edits that put a mark in place of long numbers and keys."""
    return [(*m.span(), "<removed>") for m in PRIVATE.finditer(text)]


def count_edited(docs: DataFrame, tokenizer: str, find_edits: Callable[[str], list[Edit]]) -> DataFrame:
    """Add token counts before and after the edits that ``find_edits`` wants for a text.

    Adds ``n_tokens``, ``n_edits``, ``n_tokens_edited`` and ``chars_encoded_again``,
    in place of columns of these names. Null texts have no tokens.
    """
    count = token_counter(tokenizer)

    def run(texts: list[str | None]) -> list[list]:
        rows = []
        for text in texts:
            tree = TokenTree(text or "", count)
            before, encoded, edits = tree.total, tree.encoded_chars, find_edits(text or "")
            tree.apply(edits)
            rows.append((before, len(edits), tree.total, tree.encoded_chars - encoded))
        return [list(column) for column in zip(*rows)]

    return add_columns(docs, ["text"], "n_tokens bigint, n_edits bigint, n_tokens_edited bigint, "
                                       "chars_encoded_again bigint", run)


def redacted_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token count, and its count once long numbers and keys are removed.

    The tokenizer is read from the folder in the environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_edited(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS), redactions).drop("text")
