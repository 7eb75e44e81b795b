"""Audit how document filters interact, whatever order they run in.

Each document has a mask of the filters that it fails. Per part of the corpus
the masks are counted, and a decision diagram is built from the counts: a node
asks one filter, has a branch for documents that pass and one for those that
fail, and knows how many documents reach it. Equal nodes are one. The path on
which every filter passes then shows what each step keeps and removes. Another
order of the filters needs no new count: swapping two adjacent levels again and
again leads through all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tapwire.llm.storage import write_and_read
from tapwire.llm.words import TextSlice, text_slices
from tapwire.sources.tables import read_table

#: Short texts, repetitive texts, many capitals, markup symbols, and copies.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))


def text_failures(text: TextSlice) -> np.ndarray:
    """Per text, a bit for each of the filters A to D that it fails."""
    words = np.unique(np.stack([text.word_rows.astype(np.uint64), text.word_hashes()]), axis=1)
    distinct = np.bincount(words[0].astype(np.int64), minlength=text.n_rows)
    failed = (text.n_words < LEAST_WORDS,
              100 * distinct < LEAST_DISTINCT_PERCENT * text.n_words,
              100 * text.per_row(CAPITALS[text.data]) > MOST_CAPITALS_PERCENT * text.per_row((text.data & 0xC0) != 0x80),
              text.per_row(SYMBOLS[text.data]) > 0)
    return sum(f.astype(np.int32) << k for k, f in enumerate(failed))


@F.arrow_udf(IntegerType())
def _text_failures(texts: pa.Array) -> pa.Array:
    return pa.array(np.concatenate([np.empty(0, np.int32), *(text_failures(t) for _, t in text_slices(texts, lower=False))]), pa.int32())


def count_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the filters they fail: part, mask, n, good, toxic."""
    text = F.coalesce("text", F.lit(""))
    facts = write_and_read(documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), _text_failures("text").alias("mask")), "text-failures")
    # Joined by digest and id together, so that a large group of copies is no single key.
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    marked = facts.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", F.col("mask").bitwiseOR(F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("mask"))
    known = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    return marked.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])


@dataclass(frozen=True, eq=False)
class Node:
    """Counts of the documents that get here (all, good, toxic), and where they go next."""

    counts: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """A decision diagram of masks: level k asks the k-th filter of ``order``."""

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        self.order = list(range(filters))
        self._nodes: dict[tuple, Node] = {}
        level = [self._nodes.setdefault(c, Node(c)) for c in (counts.get(mask, (0, 0, 0)) for mask in range(1 << filters))]
        # From the last filter to the first: it is the highest bit left, so its branches are the two halves.
        while len(level) > 1:
            level = [self._node(*pair) for pair in zip(level[: len(level) // 2], level[len(level) // 2 :])]
        self.root = level[0]

    def _node(self, passed: Node, failed: Node) -> Node:
        key = (id(passed), id(failed))
        if key not in self._nodes:
            self._nodes[key] = Node(tuple(a + b for a, b in zip(passed.counts, failed.counts)), passed, failed)
        return self._nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one."""

        def below(node: Node, depth: int) -> Node:
            if depth:
                return self._node(below(node.passed, depth - 1), below(node.failed, depth - 1))
            a, b = node.passed, node.failed
            return self._node(self._node(a.passed, b.passed), self._node(a.failed, b.failed))

        self.root = below(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Node]]:
        """Along the path on which all filters pass: each filter and its node."""
        node = self.root
        for one in self.order:
            yield one, node
            node = node.passed


def swaps_through_all_orders(items: int) -> Iterator[int]:
    """Levels to swap with the next one, one after another, to meet every order of ``items`` once.

    The last item moves through the order of the others from end to end; then they take their next order.
    """
    if items > 1:
        for k, rest in enumerate([*swaps_through_all_orders(items - 1), None]):
            yield from range(items - 1) if k % 2 else reversed(range(items - 1))
            if rest is not None:
                # The last item stands first after every other run, so the others begin one level further down.
                yield rest + (k % 2 == 0)


def _audit_part(masks: pa.Table) -> pa.Table:
    """All steps of all orders for the masks of one part."""
    diagram = Diagram({m: tuple(counts) for m, *counts in zip(*(masks[c].to_pylist() for c in ("mask", "n", "good", "toxic")))}, len(FILTERS))
    removed_by, failing, only, rows = [0] * len(FILTERS), {}, {}, []
    for level in [None, *swaps_through_all_orders(len(FILTERS))]:
        if level is not None:
            diagram.swap(level)
        name = "".join(FILTERS[k] for k in diagram.order)
        for step, (one, node) in enumerate(diagram.steps(), 1):
            removed, good, toxic = node.failed.counts
            removed_by[one] += removed
            # Asked first, a filter removes all that fail it; asked last, those that fail nothing else.
            if step == 1:
                failing[one] = removed
            if step == len(FILTERS):
                only[one] = removed
            rows.append((one, name, step, node.passed.counts[0], removed, good, toxic))
    return pa.Table.from_pylist([
        {"part": masks["part"][0].as_py(), "filter_order": name, "step": step, "kept": kept, "removed": removed, "redundant": failing[one] - removed,
         "unique_fails": only[one], "good_lost": good, "toxic_lost": toxic, "shapley": removed_by[one]} for one, name, step, kept, removed, good, toxic in rows],
        pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *[(c, pa.int64()) for c in COUNTS]]))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each place of each order: part, filter_order, step and counts.

    documents: doc_id, text, source; labels: doc_id, quality, toxic. A part is
    a source; null and empty ones are the same part. Null texts are empty. A text
    fails as a copy if a smaller doc_id has the same text; rows without an id, and
    repeated rows of the smallest id, don't. With several labels for a document,
    one that calls it good or toxic decides. An empty table gives an empty result.

    redundant are the documents that fail the filter but were removed before;
    unique_fails fail no other filter; shapley adds up what the filter removes
    in all orders.
    """
    return count_masks(documents, labels).groupBy("part").applyInArrow(_audit_part, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters over the documents table."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
