"""Identify languages with Bloom filters that answer for all languages at once.

Each slot of the filter holds one bit per language. Looking up an n-gram of
four bytes ANDs its slots, which gives the set of all languages that contain
it. A text's n-grams then vote: per language the bits are counted, the expected
number of false positives is taken off, and the language that knows the largest
share of the text wins.

A language's n-grams are those that make up at least ``1 / GRAMS`` of its
training text, so that their number is bounded whatever the corpus' size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwire.llm.storage import release_memory, write_and_read
from tapwire.llm.words import TextSlice, mix, text_slices
from tapwire.sources.tables import read_table

GRAMS = 50_000
HASHES = 4
SLOTS_PER_GRAM = 8
UNDETERMINED = "und"
#: Share of the lowest usual score that a text in a learned language must reach.
MARGIN = 0.8

#: Letters stay, A-Z in lower case; other ASCII signs all count as one separator.
_FOLD = np.full(256, ord(" "), np.uint32)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[ord("a") : ord("z") + 1] = _FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def grams(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """All four-byte n-grams that begin or end no gap between words, and the text of each."""
    b = _FOLD[text.data]
    if len(b) < 4:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    rows = np.repeat(np.arange(text.n_rows), np.diff(text.offsets))
    whole = (rows[:-3] == rows[3:]) & (b[1:-2] != 32) & (b[2:-1] != 32)
    values = b[:-3] << np.uint32(24) | b[1:-2] << np.uint32(16) | b[2:-1] << np.uint32(8) | b[3:]
    return values[whole], rows[:-3][whole]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        codes = np.asarray(langs.indices, np.int64)
        parts = []
        for first, text in text_slices(batch["text"]):
            found, rows = grams(text)
            parts.append(np.unique(codes[first + rows].astype(np.uint64) << np.uint64(32) | found, return_counts=True))
        if parts:
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)
            names = langs.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([names, pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])
    release_memory()


@dataclass(frozen=True)
class LanguageFilter:
    """names: the languages, a bit each; slots: one row of 64-bit words per slot; noise: chance of a false positive by language."""

    names: list[str]
    slots: np.ndarray
    noise: np.ndarray

    @classmethod
    def build(cls, names: list[str], languages: np.ndarray, found: np.ndarray) -> LanguageFilter:
        """languages: index into names of each n-gram in ``found``."""
        size = 1 << max(10, int(SLOTS_PER_GRAM * max(1, len(np.unique(found)))).bit_length())
        slots = np.zeros((size, len(names) // 64 + 1), np.uint64)
        for places in cls._places(found, size):
            np.bitwise_or.at(slots, (places, languages // 64), np.uint64(1) << (languages % 64).astype(np.uint64))
        filled = [np.count_nonzero(slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) / size for i in range(len(names))]
        return cls(names, slots, np.array(filled) ** HASHES)

    @staticmethod
    def _places(found: np.ndarray, size: int) -> Iterator[np.ndarray]:
        hashed = mix(found.astype(np.uint64) + np.uint64(1))
        step = hashed >> np.uint64(32) | np.uint64(1)
        for k in range(HASHES):
            yield ((hashed + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64)

    def shares(self, text: TextSlice) -> np.ndarray:
        """Per text and language, the corrected share of its n-grams that the language contains."""
        found, rows = grams(text)
        masks = np.full((len(found), self.slots.shape[1]), ~np.uint64(0))
        for places in self._places(found, len(self.slots)):
            masks &= self.slots[places]
        total = np.maximum(np.bincount(rows, minlength=text.n_rows), 1)
        shares = np.empty((text.n_rows, len(self.names)))
        for i, noise in enumerate(self.noise):
            known = masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)
            shares[:, i] = (np.bincount(rows, known, text.n_rows) / total - noise) / (1 - noise)
        return np.clip(shares, 0, 1)

    def predict(self, texts: pa.Array) -> pa.Array:
        """A struct of lang_pred and score per text."""
        best, scores = [np.empty(0, np.int64)], [np.empty(0)]
        for _, text in text_slices(texts) if self.names else ():
            shares = self.shares(text)
            best.append(shares.argmax(axis=1))
            scores.append(shares.max(axis=1))
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        if not self.names:
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))], names=["lang_pred", "score"])
        names = pc.if_else(letters, pa.array(self.names, pa.string()).take(pa.array(np.concatenate(best))), UNDETERMINED)
        return pa.StructArray.from_arrays([names, pc.if_else(letters, pa.array(np.concatenate(scores)), 0.0)], names=["lang_pred", "score"])


def learn_languages(training: DataFrame) -> LanguageFilter:
    """Build the filter from all texts with a language (columns text, lang; nulls are left out).

    The driver gets at most GRAMS n-grams for each language.
    """
    counts = (training.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = write_and_read(counts, "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") * GRAMS >= F.col("total")).select("lang", "gram").toArrow()
    names = sorted(set(common["lang"].to_pylist()))
    languages = np.asarray(pc.index_in(common["lang"], pa.array(names, pa.string())), np.int64)
    return LanguageFilter.build(names, languages, np.asarray(common["gram"], np.int64))


def predicted_language(text: Column, languages: LanguageFilter) -> Column:
    """lang_pred and score of a text column: ``und`` with score 0 for null texts and texts without a letter."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = languages.predict(texts)
        release_memory()
        return found

    return predict(text)


def is_held_out(parts: int, part: int) -> Column:
    """Whether a document's id falls into one of ``parts`` equal parts."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def language_report(documents: DataFrame) -> DataFrame:
    """Predict the language of every document after learning from two thirds of them: doc_id, held_out, lang_pred, score."""
    held_out = F.coalesce(is_held_out(3, 1), F.lit(False))
    languages = learn_languages(documents.where(~held_out))
    predicted = documents.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), languages).alias("p"))
    return predicted.select("doc_id", "held_out", "p.lang_pred", "p.score")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the languages of the documents table."""
    return language_report(read_table(spark, folder, "documents"))


def least_known_score(texts: DataFrame) -> float:
    """The score below which a text is in no learned language.

    Languages are learned from two thirds of the texts. Nearly all others that
    have a language score higher than this; texts in other languages score lower.
    """
    held_out = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    known = texts.where("lang is not null and text is not null").select("text", "lang")
    scores = known.where(held_out).select(predicted_language(F.col("text"), learn_languages(known.where(~held_out)))["score"].alias("score"))
    # Not a filter: Spark would score every text once for it and once more for the result.
    least = scores.agg(F.percentile_approx(F.when(F.col("score") > 0, F.col("score")), 0.001, 10_000)).first()[0]
    return MARGIN * (least or 0.0)


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """Drop documents without a letter and those in no learned language; the rest stay as they are.

    Each row is judged by its own text, whatever its id or language says. If no
    document has a language, none stays.
    """
    found = predicted_language(F.col("text"), learn_languages(documents))
    return documents.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= least_known_score(documents)))
