"""Language identification of documents that may mix languages.

A document is seen as drawn from several languages at once. Expectation
maximisation finds the shares of the languages under which its letter trigrams
are likeliest, and a penalty for each further language decides how many of them
the document has.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.frames import add_columns, in_fold
from folio.sources.tables import read_table

BINS = 1 << 16
UNDETERMINED = "und"
# Characters that are counted at once, so that memory does not follow the text's length.
PIECE = 1 << 20
ROUNDS = 25
# Log-likelihood that a further language must gain, per natural logarithm of the trigram count.
PENALTY = 2.0


@functools.cache
def _letters() -> np.ndarray:
    """The lower-case letter of each code point; a space for all that is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts of a text's hashed letter trigrams; None if it has no letter.

    Runs of other characters count as one space between words.
    """
    if not text:
        return None
    counts = np.zeros(BINS, np.int64)
    for start in range(0, len(text), PIECE):
        piece = text[max(0, start - 2):start + PIECE]
        piece = f"{'' if start else ' '}{piece}{' ' if start + PIECE >= len(text) else ''}"
        codes = _letters()[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4")]
        blank = codes == 32
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        keep = ~(blank[1:-1] & (blank[:-2] | blank[2:]))
        bins = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
        counts += np.bincount(bins[keep], minlength=BINS)
    return counts if counts.any() else None


def trigram_table(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The learned languages and the likelihood of each trigram bin in each of them.

    All rows of ``docs`` with text and language are counted. Every task sends
    one sum per language and bin, so the result is bounded by their number.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for row_text, row_lang in zip(*(column.to_pylist() for column in batch.columns)):
                if (found := trigram_counts(row_text)) is not None:
                    if row_lang in sums:
                        sums[row_lang] += found
                    else:
                        sums[row_lang] = found
        for name, found in sums.items():
            bins = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(bins)), pa.array(bins), pa.array(found[bins])],
                                             names=["lang", "bin", "n"])

    labelled = docs.select(F.col(text), F.col(lang)).where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = (labelled.mapInArrow(count, "lang string, bin bigint, n bigint")
              .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((BINS, len(langs)), 0.5)
    table[counts["bin"], np.searchsorted(langs, counts["lang"])] += counts["n"]
    return langs, (table / table.sum(axis=0)).astype(np.float32)


def mixture(weights: np.ndarray, likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) that make the weighted trigrams likeliest, by EM."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1], np.float32)
    total = weights.sum()
    for _ in range(ROUNDS if len(shares) > 1 else 0):
        step = shares * (likelihoods.T @ (weights / (likelihoods @ shares))) / total
        moved = np.abs(step - shares).max()
        shares = step
        if moved < 1e-3:
            break
    return shares, float(weights @ np.log(np.maximum(likelihoods @ shares, 1e-30)))


def language_shares(text: str | None, langs: list[str], table: np.ndarray) -> dict[str, float]:
    """The languages of a text and their shares, largest first; empty if it has no letter.

    Languages are tried in order of their share among all, one more at a time,
    for as long as the penalised likelihood rises.
    """
    counts = trigram_counts(text)
    if counts is None or not langs:
        return {}
    bins = np.flatnonzero(counts)
    weights, likelihoods = counts[bins].astype(np.float32), table[bins]
    order = np.argsort(-mixture(weights, likelihoods)[0], kind="stable")
    penalty = PENALTY * np.log(weights.sum() + 1)
    best, chosen = -np.inf, {}
    for size in range(1, len(langs) + 1):
        shares, fit = mixture(weights, likelihoods[:, order[:size]])
        if fit - penalty * size <= best:
            break
        best = fit - penalty * size
        chosen = {langs[i]: min(1.0, float(s)) for i, s in zip(order, shares)}
    return dict(sorted(chosen.items(), key=lambda x: (-x[1], x[0])))


def identify_languages(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """Add ``lang_pred``, its share ``score`` and the share of every language found.

    Columns of these names are replaced. A null text, or one without letters,
    is ``und`` with score 0; so is every text if no language was learned.
    """
    def predict(texts: list[str | None]) -> list[list]:
        found = [language_shares(t, langs, table) for t in texts]
        tops = [next(iter(f.items()), (UNDETERMINED, 0.0)) for f in found]
        return [[t[0] for t in tops], [t[1] for t in tops], [list(f.items()) for f in found]]

    return add_columns(docs, ["text"], "lang_pred string, score double, lang_shares map<string, double>", predict)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = read_table(spark, root, "documents")
    held_out = in_fold("doc_id", 3, 1)
    langs, table = trigram_table(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), langs, table).drop("text")
