"""From crawled documents to training data: filter, de-duplicate, mix and encode.

Each stage takes a Spark session, the documents that its predecessor kept, and
the folder of tables. Its result is written and read back before the next one.
Until the last stage the columns stay those of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwire.llm.jaccard_join import drop_near_duplicates
from tapwire.llm.language_id import keep_known_languages
from tapwire.llm.piece_encoding import piece_ids
from tapwire.llm.quality_rules import keep_good_documents
from tapwire.llm.source_mix import mixed_documents
from tapwire.llm.storage import write_and_read
from tapwire.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target sizes."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts into token ids."""
    return docs.select("doc_id", "lang", "source", piece_ids(F.col("text")).alias("ids"))


STAGES = [
    ("quality", quality),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_and_read(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
