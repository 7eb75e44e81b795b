"""Score toxicity with weak supervision.

Many voters look for signs of toxicity: lexicons of word beginnings that stand
out in the labelled texts, and patterns of how such words are
used. No voter is trusted as such. A generative label model explains how often
the voters fire together over all training texts by one hidden cause; it
estimates how reliable each voter is and discounts voters that repeat others. A
linear classifier over word beginnings then learns the model's posterior
labels, and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tapwire.llm.id_filter import may_hold, name_filter
from tapwire.llm.language_id import is_held_out
from tapwire.llm.storage import write_and_read
from tapwire.llm.words import TextSlice, text_slices
from tapwire.sources.tables import read_table

#: Labelled texts of each class that the classifier's weights are fitted on, at most.
SAMPLE_PER_CLASS = 8_000
#: Bytes of a word's beginning that serve as a feature; endings vary more.
BEGINNINGS = (4, 6)
LEXICONS = 12
PATTERNS = ("several terms", "terms close together", "term in the first words", "shouting")
VOTERS = LEXICONS + len(PATTERNS)
#: Standard errors by which a term's rates in the two classes must differ.
SIGNIFICANT = 4.0
#: Toxic texts that a lexicon term must explain at least.
LEAST_EXPLAINED = 3
#: How much more a lexicon term's share of clean texts counts than its share of toxic ones.
CLEAN_COST = 5.0


def features(text: TextSlice) -> np.ndarray:
    """Hashes of every word's beginnings, a row for each length."""
    return np.stack([text.hashes(text.starts, np.minimum(text.starts + n, text.ends)) for n in BEGINNINGS])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold a feature."""
    for batch in batches:
        toxic, found = np.asarray(batch["toxic"], np.int64), []
        for first, text in text_slices(batch["text"]):
            pairs = np.unique(np.stack([features(text).ravel(), np.tile(text.word_rows, len(BEGINNINGS)).astype(np.uint64)]), axis=1)
            found.append(np.stack([pairs[0], toxic[first + pairs[1].astype(np.int64)].astype(np.uint64)]))
        if found:
            (terms, classes), counts = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(classes.astype(np.int64)), pa.array(counts)], names=["term", "toxic", "n"])


@dataclass(frozen=True)
class Terms:
    """Telling features in order of their hashes, the lexicon of each, and how many labelled texts hold it."""

    hashes: np.ndarray
    lexicon: np.ndarray
    texts: np.ndarray

    def find(self, text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Index of the term and of the word, for every occurrence of a term."""
        found = features(text)
        if not len(self.hashes):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        _, word = hit = np.nonzero(self.hashes[at] == found)
        return at[hit], word

    def held_by(self, text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The distinct terms of each text, and the texts."""
        term, word = self.find(text)
        pairs = np.unique(text.word_rows[word] * max(1, len(self.hashes)) + term)
        return pairs % max(1, len(self.hashes)), pairs // max(1, len(self.hashes))

    def votes(self, text: TextSlice) -> np.ndarray:
        """Per text, a bit for each voter that fires."""
        term, word = self.find(text)
        word, first = np.unique(word, return_index=True)
        term, rows = term[first], text.word_rows[word]
        votes = np.zeros(text.n_rows, np.int64)
        np.bitwise_or.at(votes, rows, 1 << self.lexicon[term])
        begins = np.cumsum(text.n_words) - text.n_words
        close = (rows[1:] == rows[:-1]) & (np.diff(word) <= 10)
        shouted = text.per_row(text.data == ord("!")) * 5 >= np.maximum(text.n_words, 1)
        for k, fired in enumerate((np.bincount(rows, minlength=text.n_rows) >= 2, np.bincount(rows[1:][close], minlength=text.n_rows) > 0,
                                   np.bincount(rows[word - begins[rows] < 20], minlength=text.n_rows) > 0, shouted)):
            votes |= fired.astype(np.int64) << (LEXICONS + k)
        return votes


def _best_terms(terms: Terms, value: np.ndarray):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text in text_slices(batch["text"]):
                held, rows = terms.held_by(text)
                order = np.lexsort((held, -value[held], rows))
                first = order[np.flatnonzero(np.diff(rows[order], prepend=-1))]
                found, counts = np.unique(held[first], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["at", "n"])

    return best


def learn_terms(labelled: DataFrame) -> Terms:
    """Choose lexicon terms from labelled texts; labelled has text and toxic (0 or 1).

    Candidates are the features whose rates in toxic and other texts differ
    significantly. Copies of one toxic text would make all its words look
    telling, so each toxic text counts only for the best of its candidates.
    """
    sizes = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    counts = labelled.select("text", "toxic").mapInArrow(_count_terms, "term long, toxic long, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c"))
    t_rate, c_rate = F.col("t") / toxic, F.col("c") / clean
    pooled = (F.col("t") + F.col("c")) / (toxic + clean)
    z = (t_rate - c_rate) / F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean) + 1e-12)
    chosen = counts.where((z >= SIGNIFICANT) & (t_rate > CLEAN_COST * c_rate)).toArrow()
    hashes = np.asarray(chosen["term"], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    t, c = np.asarray(chosen["t"], np.int64)[order], np.asarray(chosen["c"], np.int64)[order]
    candidates, cost = Terms(hashes[order], np.zeros(len(order), np.int64), t + c), CLEAN_COST * c / clean
    best = labelled.where("toxic = 1").select("text").mapInArrow(_best_terms(candidates, t / toxic - cost), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    explained = np.bincount(np.asarray(best["at"], np.int64), np.asarray(best["n"], np.int64), len(order))
    picked = np.flatnonzero((explained >= LEAST_EXPLAINED) & (explained / toxic > cost))
    rank = np.argsort(np.argsort(-explained[picked], kind="stable"))
    return Terms(candidates.hashes[picked], rank % LEXICONS, (t + c)[picked])


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of toxicity for every possible set of votes, from how often each set occurs.

    counts has a row for texts labelled clean, one for those labelled toxic, and one for all others.

    Expectation maximisation estimates each voter's firing rate with and
    without the hidden cause. Correlations that the cause leaves unexplained
    then lower the weight of the voters that share them.
    """
    fired = (patterns[:, None] >> np.arange(VOTERS) & 1).astype(float)
    posterior = np.where(fired.sum(axis=1) > 0, 0.9, 0.01)
    every = (np.arange(1 << VOTERS)[:, None] >> np.arange(VOTERS) & 1).astype(bool)
    weights = np.ones(VOTERS)

    def evidence(votes: np.ndarray) -> np.ndarray:
        each = np.where(votes, np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0])))
        return np.log(prior / (1 - prior)) + each @ weights

    for at in range(rounds):
        mass = counts[:2] + counts[2] * np.stack([1 - posterior, posterior])
        prior = np.clip(mass[1].sum() / max(1, counts.sum()), 1e-4, 0.5)
        rates = np.clip((mass @ fired + 0.1) / (mass.sum(axis=1, keepdims=True) + 1), 1e-5, 1 - 1e-5)
        if at == rounds // 2:
            rest = (fired - rates[1]) * np.sqrt(mass[1])[:, None]
            shared = rest.T @ rest
            scale = np.sqrt(np.outer(np.diag(shared), np.diag(shared))) + 1e-9
            weights = 1 / np.maximum(1, (np.clip(shared / scale, 0, 1)).sum(axis=1))
        posterior = 1 / (1 + np.exp(-evidence(fired > 0)))
    return 1 / (1 + np.exp(-evidence(every)))


def _count_votes(terms: Terms):
    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, total = np.asarray(batch["toxic"], np.int64), np.zeros(3 << VOTERS, np.int64)
            for first, text in text_slices(batch["text"]):
                total += np.bincount(terms.votes(text) + (toxic[first : first + text.n_rows] << VOTERS), minlength=len(total))
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at >> VOTERS), pa.array(at & (1 << VOTERS) - 1), pa.array(total[at])], names=["toxic", "votes", "n"])

    return votes


def _vote_counts(terms: Terms, texts: DataFrame) -> np.ndarray:
    """How often each set of votes occurs (columns), by the texts' ``toxic`` from 0 to 2 (rows)."""
    counts = np.zeros((3, 1 << VOTERS), np.int64)
    for toxic, votes, n in texts.select("text", "toxic").mapInArrow(_count_votes(terms), "toxic long, votes long, n long").groupBy("toxic", "votes").agg(F.sum("n")).collect():
        counts[toxic, votes] = n
    return counts


@dataclass(frozen=True)
class Classifier:
    """A weight for each term that a text holds, and a constant."""

    terms: Terms
    weights: np.ndarray
    constant: float

    @classmethod
    def fit(cls, terms: Terms, labels: np.ndarray, held: np.ndarray, rows: np.ndarray, odds: np.ndarray, rounds: int = 300, shrink: float = 1e-4) -> Classifier:
        """Logistic regression by gradient descent with momentum.

        labels: posterior labels of sample texts; held and rows: the terms they
        hold. odds: log-odds of the posterior labels of all texts with a term.
        """
        weights, constant, speed, drift = np.zeros(len(terms.hashes)), -3.0, 0.0, 0.0
        if not len(labels):
            return cls(terms, weights, constant)
        constant, seen = 0.0, np.bincount(held, minlength=len(weights))
        size = np.maximum(seen, 20)
        for _ in range(rounds):
            error = 1 / (1 + np.exp(-np.bincount(rows, weights[held], len(labels)) - constant)) - labels
            speed = 0.9 * speed - 0.2 * (np.bincount(held, error[rows], len(weights)) / size + shrink * weights)
            drift = 0.9 * drift - 0.2 * error.mean()
            weights, constant = weights + speed, constant + drift
        # The sample says little about a term that few of its texts hold. A text with such a term scores what all texts with it do on average.
        return cls(terms, np.where(seen >= np.minimum(20, terms.texts), weights, odds - constant), constant)

    def score(self, texts: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for _, text in text_slices(texts):
            term, row = self.terms.held_by(text)
            scores.append(1 / (1 + np.exp(-np.bincount(row, self.weights[term], text.n_rows) - self.constant)))
        return pa.array(np.concatenate(scores))


def _votes_and_terms(terms: Terms):
    """Votes of each text and the terms that it holds."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text in text_slices(batch["text"]):
                held, rows = terms.held_by(text)
                ends = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=text.n_rows))))
                yield pa.RecordBatch.from_arrays([pa.array(terms.votes(text)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(held))], names=["votes", "terms"])

    return found


def _posterior_sums(terms: Terms, label_of: np.ndarray):
    """Per term, the texts that hold it and the sum of their posterior labels."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(terms.hashes)))
        for batch in batches:
            for _, text in text_slices(batch["text"]):
                held, rows = terms.held_by(text)
                total += np.stack([np.bincount(held, minlength=total.shape[1]), np.bincount(held, label_of[terms.votes(text)][rows], total.shape[1])])
        at = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0, at]), pa.array(total[1, at])], names=["at", "n", "toxic"])

    return sums


def _labelled_texts(training: DataFrame, known: DataFrame) -> DataFrame:
    """The texts with a label. A bit table of the labelled ids keeps most others from being moved."""
    table = name_filter(known.select(F.xxhash64("doc_id").alias("name")))

    @F.arrow_udf(BooleanType())
    def possible(names: pa.Array) -> pa.Array:
        return pa.array(may_hold(table, np.asarray(names, np.int64)))

    return training.select("doc_id", "text").where(possible(F.xxhash64("doc_id"))).join(known.hint("merge"), "doc_id")


def learn_toxicity(training: DataFrame, labels: DataFrame) -> Classifier:
    """Fit voters, label model and classifier. training: doc_id, text; labels: doc_id, toxic (0, 1; others are ignored).

    A document with several labels is toxic if one says so. Repeated rows count each.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    labelled = write_and_read(_labelled_texts(training, known), "labelled-texts")
    terms = learn_terms(labelled)
    texts = training.select("text")
    votes = _vote_counts(terms, labelled) + _vote_counts(terms, texts.withColumn("toxic", F.lit(2).cast("long")))
    votes[2] -= votes[0] + votes[1]
    patterns = np.flatnonzero(votes.any(axis=0))
    label_of = fit_label_model(patterns, votes[:, patterns])
    odds = np.zeros(len(terms.hashes))
    for at, n, toxic in texts.mapInArrow(_posterior_sums(terms, label_of), "at long, n double, toxic double").groupBy("at").agg(F.sum("n"), F.sum("toxic")).collect():
        odds[at] = np.log((toxic + 0.5) / (n - toxic + 0.5))
    sample = labelled.join(F.broadcast(chosen[0].union(chosen[1]).select("doc_id")), "doc_id").select("text").mapInArrow(_votes_and_terms(terms), "votes long, terms array<long>").toArrow()
    held = sample["terms"].combine_chunks()
    rows = np.repeat(np.arange(len(held)), np.asarray(pc.list_value_length(held)))
    return Classifier.fit(terms, label_of[np.asarray(sample["votes"], np.int64)], np.asarray(held.flatten(), np.int64), rows, odds)


def toxicity(text: Column, classifier: Classifier) -> Column:
    """Score of a text column from 0 to 1; null texts score like empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return classifier.score(texts)

    return score(text)


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from four fifths of the documents and score all: doc_id, held_out, score, predicted."""
    held_out = F.coalesce(is_held_out(5, 0), F.lit(False))
    classifier = learn_toxicity(documents.where(~held_out), labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents table."""
    return toxicity_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
