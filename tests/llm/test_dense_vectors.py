import numpy as np

from tapwire.llm.vector_duplicates import near_duplicate_vectors


def test_pairs_in_a_dense_topic_are_found(spark):
    made = np.random.default_rng(2)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    topic, own = unit(made.standard_normal((1, 64))), unit(made.standard_normal((20_000, 64)))
    # Most vectors have a cosine near 0.95 with each other; the first 300 have a partner at about 0.985.
    own[300:600] = unit(own[:300] + 0.9 * unit(made.standard_normal((300, 64))))
    vectors = np.sqrt(0.95) * topic + np.sqrt(0.05) * own
    cosines = (unit(vectors[:300]) * unit(vectors[300:600])).sum(axis=1)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    component = {r.vec_id: r.component_id for r in near_duplicate_vectors(table).select("vec_id", "component_id").collect()}
    linked = np.flatnonzero(cosines >= 0.98)
    assert len(linked) > 200
    assert sum(component[i] == component[i + 300] for i in linked.tolist()) >= 0.99 * len(linked)
