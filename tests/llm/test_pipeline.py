"""Every stage of the corpus pipeline on small rows made up for the test, with missing and repeated ids among them."""

import random
from collections import Counter

import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tapwire.llm.jaccard_join import drop_near_duplicates
from tapwire.llm.language_id import keep_known_languages, least_known_score
from tapwire.llm.quality_rules import Cutoff, fit_cutoffs, keep_good_documents, measures
from tapwire.llm.source_mix import mixed_documents

SCHEMA = "doc_id long, text string, lang string, source string, row_key string"


def prose(pick, words, length=60):
    return " ".join(pick.choices(words, k=length))


@pytest.fixture
def pick():
    return random.Random(12)


def frame(spark, rows):
    return spark.createDataFrame([(*r, "kept")[:5] for r in rows], SCHEMA)


def test_near_duplicates_are_told_apart_by_row(spark, pick):
    names = [f"word{i}" for i in range(500)]
    a, b, c = (prose(pick, names) for _ in range(3))
    rows = [(7, a, "en", "x"), (7, b, "en", "x"), (3, a, "en", "x"), (None, c, "en", "x"), (None, c, "en", "x"), (9, b + " more", "en", "x"), (None, None, None, None), (None, "", None, None)]
    got = Counter(tuple(r) for r in drop_near_duplicates(frame(spark, rows)).collect())
    assert got == Counter((*r, "kept") for r in [rows[2], rows[1], rows[3], *rows[6:]])


def test_mix_repeats_rows_without_or_with_one_id(spark):
    rows = [(None, "w " * 10, "en", "a")] * 4 + [(5, "v " * 10, "en", "a")] * 4
    got = Counter(r.text for r in mixed_documents(frame(spark, rows)).collect())
    # The only source has 150 % of its own size as target: 12 of 8 documents.
    assert sum(got.values()) == 12 and len(got) == 2


def test_languages_that_are_not_learned_go(spark, pick):
    kinds = {"en": ["the", "house", "with", "water", "thing", "morning", "where"], "de": ["haus", "wasser", "nicht", "und", "schön", "morgen"]}
    rows = [(i, prose(pick, kinds[k]), k, "x") for i, k in enumerate(["en", "de"] * 100)]
    odd = [(None, prose(pick, kinds["en"]), None, "x"), (1, "нет воды в старом доме за рекой", None, "x"), (2, "1 2 3", "en", "x"), (3, None, "en", "x")]
    got = {r.text for r in keep_known_languages(frame(spark, rows + odd)).collect()}
    assert got == {r[1] for r in rows} | {odd[0][1]}
    assert keep_known_languages(frame(spark, [(1, "no language is known", None, "x")])).count() == 0


def test_texts_are_scored_once_for_the_least_score(spark, pick, monkeypatch):
    """A filter on the score would have each text scored by two Python workers."""
    plans, first = [], DataFrame.first
    monkeypatch.setattr(DataFrame, "first", lambda df: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), first(df))[1])
    rows = [(i, prose(pick, ["the", "house", "with", "water"]), "en", "x") for i in range(60)]
    assert 0 < least_known_score(frame(spark, rows)) <= 0.8
    assert [p.count("ArrowEvalPython") for p in plans] == [1]


def test_cutoffs_are_certified_and_spare_good_documents(spark, pick):
    names = [f"word{i}" for i in range(500)]
    rows = [(i, prose(pick, names) + (" #" * 9 if i % 4 == 0 else ""), "en", "x") for i in range(6000)]
    documents = frame(spark, rows + [(None, prose(pick, names), "en", "x"), (0, None, "en", "x")])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(6000)], "doc_id long, quality int")
    measured = documents.select("doc_id", measures(documents["text"]).alias("measures"))
    found = fit_cutoffs(measured, labels)
    assert found and all(isinstance(c, Cutoff) for c in found)
    assert keep_good_documents(documents, labels).count() == 4501
    # With few labels nothing is certain, so only the base rules hold.
    assert fit_cutoffs(measured, labels.where("doc_id < 400")) == []


def test_pipeline_runs_all_stages(spark, pick, tmp_path):
    names = [f"word{i}" for i in range(500)]
    texts = [prose(pick, names) for _ in range(40)]
    rows = [(i, t, "en", "ab"[i % 2], i) for i, t in enumerate([*texts, *texts[:5], "short", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 50 <= len(got) <= 62 and {r.doc_id for r in got} <= set(range(40))
    assert all(len(r.ids) > 60 for r in got)
