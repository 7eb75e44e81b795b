"""Repeated lines against plain Python, on texts made up for the test."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tapwire.llm.line_dedup import LineArrays, drop_repeated_lines

SPACE = " \t\n\v\f\r"
LINES = ["Subscribe to our weekly newsletter", "  SUBSCRIBE to our weekly newsletter\t", "All rights reserved, 2024 ÄÖ", "all rights reserved, 2024 äö", "short line",
         "exactly twenty chars", "nineteen characters", "ééééééééééééééééééé", "", "\r", "x" * 5000]


def texts():
    pick = random.Random(4)
    made = ["\n".join(pick.choice([*LINES, f"a line of its own, number {pick.randrange(60)}"]) for _ in range(pick.randint(1, 9))) for _ in range(80)]
    return [(i * 3 % 83, t) for i, t in enumerate([*made, None, "", "\n"])]


def expected(rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    shared = {k: max(d) for k, d in holders.items() if len(k) >= 20 and len(d) >= 3}
    result = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if shared.get(key(line), doc) == doc]
        result[doc] = (len(lines), len(lines) - len(kept), max((len(holders[k]) for k in map(key, lines) if k in shared), default=0), "\n".join(kept))
    return result


@pytest.mark.parametrize("most_lines", [1000, 0])
def test_lines_equal_plain_python(spark, most_lines):
    rows = [(doc, text, "clash") for doc, text in texts()]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines string"), most_lines=most_lines).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == expected(texts())
    assert sum(r.n_dropped for r in got) > 100


def test_rows_without_id_give_way_and_repeated_rows_of_the_last_id_stay(spark):
    line = "a line that four rows share"
    got = drop_repeated_lines(spark.createDataFrame([(None, line), (4, line), (9, line), (9, line)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, ""), (4, ""), (9, line), (9, line)]


def test_every_key_has_its_own_place():
    keys = np.random.default_rng(2).integers(0, 1 << 63, (20_000, 2), np.uint64)
    keys[:50, 0] = keys[0, 0]
    arrays = LineArrays.build(keys[:10_000], np.arange(1, 10_001), np.arange(10_000) * 2)
    assert sorted(arrays.places(keys[:10_000])) == list(range(10_000))
    counts, last = arrays.find(keys)
    assert (counts[:10_000] == np.arange(1, 10_001)).all() and (last[:10_000] == np.arange(10_000) * 2).all() and not counts[10_000:].any()


def test_no_documents_give_no_rows(spark):
    for most_lines in (0, 10):
        assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string"), most_lines=most_lines).count() == 0
