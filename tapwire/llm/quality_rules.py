"""Quality rules whose cutoffs come with a bound on how many good documents they reject.

Each document is measured once. Fixed base rules reject very short and very
repetitive texts. Further rules compare a measure, in thousandths, with a
cutoff that labelled documents must justify: one half of them proposes the
cutoff that catches most bad documents at least cost, the other half tests all
cutoffs of a stratum together with an exact binomial bound. They are used only
where the bound shows, at the chosen confidence and corrected for the number of
tests, that they reject at most ``max_false_rejections`` of the good documents
of the stratum. Without enough labels a stratum gets no cutoff and keeps its
documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwire.llm.storage import release_memory, write_and_read
from tapwire.llm.words import mix, runs, text_slices
from tapwire.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATES = ("symbol_rate", "dup_line_rate", "repeat_rate", "capital_rate", "bare_sign_rate", "shout_rate")
MEASURES = f"struct<{', '.join(f'{c}: bigint' for c in (*COUNTS, *RATES))}>"
WINDOW = 8
#: Strata by length in words: the same rate means different things in a note and in a book.
STRATA = (100, 1000)

_SYMBOL, _CAPITAL, _LETTER, _SHOUT = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[ord("A") : ord("Z") + 1] = True
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER |= _CAPITAL
_LETTER[0x80:] = True
_SHOUT[list(b"!?")] = True


def _repeated_words(text) -> np.ndarray:
    """Per text, the words inside windows of eight words that occur twice or more in it."""
    windows, first = runs(text.word_hashes(), text.word_rows, WINDOW)
    windows = mix(windows + text.word_rows[first].astype(np.uint64))
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return np.zeros(text.n_rows, np.int64)
    hits = first[np.isin(windows, again)]
    cover = np.zeros(len(text.starts) + 1, np.int64)
    np.add.at(cover, hits, 1)
    np.add.at(cover, hits + WINDOW, -1)
    return np.bincount(text.word_rows[np.cumsum(cover)[:-1] > 0], minlength=text.n_rows)


def _repeated_lines(text) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines that hold a word, and those of them that equal an earlier line."""
    if not len(text.data):
        return np.zeros(text.n_rows, np.int64), np.zeros(text.n_rows, np.int64)
    breaks = np.flatnonzero(text.data == 10)
    starts = np.unique(np.concatenate((text.offsets[:-1], breaks + 1)))
    starts = starts[starts < len(text.data)]
    # A line ends at its line break or with its text; the next start is one of both.
    ends = np.append(starts[1:], len(text.data))
    ends = ends - ((text.data[ends - 1] == 10) if len(ends) else 0)
    filled = np.concatenate(([0], np.cumsum(text.is_word)))
    some = filled[ends] > filled[starts]
    starts, ends = starts[some], ends[some]
    rows = text.rows_of(starts)
    lines = np.bincount(rows, minlength=text.n_rows)
    _, first = np.unique(mix(text.hashes(starts, ends) + rows.astype(np.uint64)), return_index=True)
    return lines, lines - np.bincount(rows[first], minlength=text.n_rows)


def measure_texts(texts: pa.Array) -> pa.Array:
    """One struct of counts, and rates in thousandths, per text."""
    parts = []
    for _, text in text_slices(texts, lower=False):
        characters = text.is_word & ((text.data < 0x80) | (text.data >= 0xC0))
        words, chars, symbols = text.n_words, text.per_row(characters), text.per_row(_SYMBOL[text.data])
        lines, dup_lines = _repeated_lines(text)
        repeated = _repeated_words(text)
        letters, capitals = text.per_row(_LETTER[text.data]), text.per_row(_CAPITAL[text.data])
        bare = np.bincount(text.word_rows[(text.ends - text.starts == 1) & _SYMBOL[text.data[text.starts]]], minlength=text.n_rows)
        shouts = text.per_row(_SHOUT[text.data])
        rate = lambda part, whole: 1000 * part // np.maximum(whole, 1)
        parts.append([words, chars, symbols, dup_lines, repeated, rate(symbols, chars), rate(dup_lines, lines),
                      rate(repeated, words), rate(capitals, letters), rate(bare, words), rate(shouts, words)])
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] or [np.empty(0, np.int64)] * len(COUNTS + RATES)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=[*COUNTS, *RATES])


def measures(text: Column) -> Column:
    """The measures of a text column; null and empty texts measure zero everywhere."""

    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        found = measure_texts(texts)
        release_memory()
        return found

    return measured(text)


def base_failed(m: Column) -> Column:
    """Fewer than 20 words, or more than 30 % of the words in repeated windows."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def stratum(m: Column) -> Column:
    return reduce(lambda n, edge: n + (m["n_words"] >= edge).cast("int"), STRATA, F.lit(0))


@dataclass(frozen=True)
class Cutoff:
    """Reject documents of a stratum whose rate is ``at_least`` or more."""

    stratum: int
    rate: str
    at_least: int


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) of a binomial X, summed exactly."""
    log = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
    return min(1.0, sum(math.exp(log(i)) for i in range(min(k, n) + 1)))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejections: float = 0.005, error: float = 0.05,
                cost: int = 20) -> list[Cutoff]:
    """Choose and certify cutoffs on all labelled documents.

    measured: doc_id and the struct ``measures``; labels: doc_id and quality
    (1 good, 0 bad; other values and nulls are ignored). One half of them
    proposes at most one cutoff for each rate of a stratum, those that gain most
    first. The other half certifies as many of them as together reject few good
    documents. cost: how many bad documents a rejected good one outweighs when a
    cutoff is proposed. The driver only gets counts by stratum, rate and thousandth.
    """
    m, level = F.col("measures"), stratum(F.col("measures")).alias("stratum")
    labelled = (measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality").distinct(), "doc_id")
                .where(~base_failed(m)).withColumn("half", (F.crc32(F.col("doc_id").cast("string")) / 64 % 2).cast("int")))
    rates = F.explode(F.create_map(*[x for r in RATES for x in (F.lit(r), F.least(m[r], F.lit(1001)))])).alias("rate", "value")
    table: dict[tuple, np.ndarray] = {}
    for r in labelled.where("half = 0").select(level, "quality", rates).groupBy("stratum", "quality", "rate", "value").count().collect():
        table.setdefault((r["stratum"], r["rate"]), np.zeros((2, 1002), np.int64))[r["quality"], r["value"]] += r["count"]
    proposed: dict[int, list[tuple[int, Cutoff]]] = {}
    for (own, rate), cells in sorted(table.items()):
        bad, good = cells[:, ::-1].cumsum(axis=1)[:, ::-1]
        gain = bad - cost * good
        gain[0] = 0
        best = int(np.flatnonzero(gain == gain.max())[-1])
        if gain[best] > 0:
            proposed.setdefault(own, []).append((int(gain[best]), Cutoff(own, rate, best)))
    ranked = {own: [c for _, c in sorted(found, key=lambda x: -x[0])] for own, found in proposed.items()}
    if not ranked:
        return []

    # Each good document counts for the first cutoff that rejects it, so the running sum is what the cutoffs so far reject together.
    first = F.coalesce(*[F.when(rejects(m, c), F.lit(k)) for cutoffs in ranked.values() for k, c in enumerate(cutoffs)], F.lit(len(RATES)))
    rejected: dict[int, np.ndarray] = {}
    for r in labelled.where("half = 1 and quality = 1").groupBy(level, first.alias("first")).count().collect():
        rejected.setdefault(r["stratum"], np.zeros(len(RATES) + 1, np.int64))[r["first"]] += r["count"]
    allowed = error / ((len(STRATA) + 1) * len(RATES))
    chosen = []
    for own, cutoffs in ranked.items():
        counts = rejected.get(own, np.zeros(len(RATES) + 1, np.int64))
        passing = [k for k in range(1, len(cutoffs) + 1) if counts.sum() and binomial_cdf(int(counts[:k].sum()), int(counts.sum()), max_false_rejections) <= allowed]
        chosen += cutoffs[: max(passing, default=0)]
    return chosen


def rejects(m: Column, cutoff: Cutoff) -> Column:
    return (stratum(m) == cutoff.stratum) & (m[cutoff.rate] >= cutoff.at_least)


def kept(m: Column, cutoffs: list[Cutoff]) -> Column:
    """Whether a document passes the base rules and every certified cutoff."""
    return ~reduce(lambda failed, c: failed | rejects(m, c), cutoffs, base_failed(m))


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document: one row per input row.

    Only doc_id and text of ``documents`` are used; further columns, whatever
    their names, are left out. A null text has no words and fails.
    """
    measured = write_and_read(documents.select("doc_id", measures(F.col("text")).alias("measures")), "quality-measures")
    m = F.col("measures")
    return measured.select("doc_id", *[m[c].alias(c) for c in (*COUNTS, *RATES)], base_failed(m).alias("base_failed"),
                           kept(m, fit_cutoffs(measured, labels)).alias("kept"))


def quality_verdicts(spark, folder: str) -> DataFrame:
    """Apply the quality rules to the documents table."""
    return quality_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that the rules reject; all columns of the rest stay as they are.

    Each row is judged by its own text. Null and empty texts fail.
    """
    measured = write_and_read(documents.select("doc_id", measures(F.col("text")).alias("measures")), "quality-measures")
    return documents.where(kept(measures(F.col("text")), fit_cutoffs(measured, labels)))
