import random

import pyarrow as pa

from tapwire.llm import toxicity


def test_insults_too_rare_for_the_sample_are_learned(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 100)
    pick = random.Random(4)
    names = [f"word{chr(97 + i % 26)}{i}" for i in range(300)]
    rows = []
    for i in range(6000):
        # Insults made up for the test: one in most toxic texts, the other in 16 of 2,000.
        insult = [] if i % 3 else ["snarfo" if i % 390 == 0 else "grublin"]
        rows.append((i, " ".join(pick.choices(names, k=20) + insult), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    classifier = toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    rare, clean = classifier.score(pa.array(["worda0 wordb1 snarfo", "worda0 wordb1"])).to_pylist()
    assert rare >= 0.5 > clean
