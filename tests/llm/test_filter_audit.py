"""The filter audit against filters applied one after another, on texts made up for the test."""

import random
import re
from itertools import permutations

from tapwire.llm.filter_audit import audit_filters, swaps_through_all_orders

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    pick = random.Random(2)
    made = [" ".join(pick.choice(["Word", "word", "other", f"w{pick.randrange(300)}"]) for _ in range(pick.choice([5, 199, 200, 260]))) + pick.choice(["", "", " #1", "é", " ABCDEFGHIJK"]) for _ in range(40)]
    made += [" ".join(f"w{i}" for i in range(n)) for n in (199, 200, 250)]
    return [None, "", " ", "A" * 3000, *made, *pick.choices(made, k=25)]


def failures(text, earlier):
    words = WORD.findall(text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in earlier}


def expected(rows, labels):
    failed, seen = {}, set()
    for doc, text, part in sorted(rows):
        failed[doc] = (part or "", {k for k, f in failures(text or "", seen).items() if f})
        seen.add(text or "")
    result = {}
    for part in {p for p, _ in failed.values()}:
        own = {doc: masks for doc, (p, masks) in failed.items() if p == part}
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, one in enumerate(order, 1):
                gone = {d for d in left if one in own[d]}
                left -= gone
                shapley[one] += len(gone)
                result[part, "".join(order), step] = [len(left), len(gone), sum(one in f for f in own.values()) - len(gone), sum(f == {one} for f in own.values()),
                                                      sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return result


def test_all_orders_equal_filters_run_in_turn(spark):
    rows = [(i * 7 % 101, t, (None, "", "a", "b")[i % 4]) for i, t in enumerate(texts())]
    labels = {i: ((None, 0, 1)[i % 3], (1, 0)[i % 2]) for i in range(0, 101, 2)}
    documents = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, source string, part string, mask int")
    got = audit_filters(documents, spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")).collect()
    assert len(got) == 3 * 600
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == expected(rows, labels)


def test_copies_without_an_id_do_not_fail_and_repeated_labels_count_once(spark):
    documents = spark.createDataFrame([(None, "x", "a"), (None, "x", "a"), (3, "x", "a"), (3, "x", "a"), (5, "x", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(5, 0, 1), (5, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    first = audit_filters(documents, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (4, 1, 1, 1)


def test_swaps_meet_every_order_once():
    for n in range(1, 7):
        order = list(range(n))
        seen = {tuple(order)}
        for k in swaps_through_all_orders(n):
            order[k], order[k + 1] = order[k + 1], order[k]
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(order))) == 1 + len(list(swaps_through_all_orders(n)))


def test_no_documents_give_no_rows(spark):
    assert audit_filters(spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
