"""Find near-duplicate vectors with sorted projection passes.

Each pass hashes every vector to the signs of random projections and sorts the
vectors of a label by these bits. Similar vectors share long prefixes, so most
stand close together in some pass. A window slides over the sorted vectors and
compares all pairs inside it exactly; verified pairs are united at once, so a
pass returns at most one edge per vector and window, also within dense groups.
Passes are independent, so a pair missed at the edge of a partition is found in
another one.

In a dense topic many vectors have nearly equal bits, and a linked pair can lie
further apart than a window. So vectors of a label that share their first bits
form a cell, with as many bits as leave a window's worth of evenly spread
vectors; cells that hold more are compared whole, block by block.

The components are then compared block by block to count every link among
their members, without listing the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwire.llm.components import connected_components
from tapwire.llm.storage import write_and_read
from tapwire.sources.tables import read_table

LEAST_COSINE = 0.98
PASSES = 12
BITS = 32
WINDOW = 64
BLOCK = 1024


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector once per pass, with its bits as a number."""
    for batch in batches:
        sizes = np.asarray(batch["size"])
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            planes = np.random.default_rng(int(size)).standard_normal((size, PASSES * BITS))
            bits = (_unit_rows(part["vector"]) @ planes > 0).reshape(-1, PASSES, BITS)
            keys = bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
            for k in range(PASSES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), k, np.int32)), part["label"], part["size"], pa.array(keys[:, k]), part["vec_id"], part["vector"]],
                    names=["pass", "label", "size", "key", "vec_id", "vector"])


def _unite(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The smallest id that each vector of a window reaches over links inside it."""
    linked = rows @ rows.T >= LEAST_COSINE
    np.fill_diagonal(linked, True)
    names = ids
    while True:
        smaller = np.where(linked, names, np.iinfo(np.int64).max).min(axis=1)
        if (smaller == names).all():
            return names
        names = smaller


def _window_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept: tuple = (None, np.empty(0, np.int64), None)
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = np.stack([np.asarray(batch[c], np.int64) for c in ("pass", "label", "size")], axis=1)
        edges = np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1
        a, b = [], []
        for start, end in zip([0, *edges], [*edges, len(groups)]):
            group, ids = tuple(groups[start]), np.asarray(batch["vec_id"])[start:end]
            rows = _unit_rows(batch["vector"].slice(start, end - start))
            if group == kept[0]:
                ids, rows = np.concatenate((kept[1], ids)), np.concatenate((kept[2], rows))
            for at in range(0, max(1, len(ids) - WINDOW), WINDOW):
                window = ids[at : at + 2 * WINDOW]
                names = _unite(window, rows[at : at + 2 * WINDOW])
                a.append(window[names != window])
                b.append(names[names != window])
            kept = (group, ids[-WINDOW:], rows[-WINDOW:])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _cell_links(members: pa.Table) -> pa.Table:
    ids = np.asarray(members["vec_id"])
    names = _unite(ids, _unit_rows(members["vector"]))
    return pa.table({"a": ids[names != ids], "b": names[names != ids]})


def _crowded_links(distinct: DataFrame, hashed: DataFrame) -> DataFrame:
    """Links (a, b) inside the cells that hold more vectors than a window."""
    bits = F.least(F.lit(BITS), F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / WINDOW)))).cast("int")
    cell = ["pass", "label", "size", "prefix"]
    celled = hashed.join(distinct.groupBy("label", "size").agg(bits.alias("bits")), ["label", "size"]).withColumn("prefix", F.expr(f"shiftright(key, {BITS} - bits)"))
    crowded = celled.groupBy(cell).count().where(F.col("count") > WINDOW).select(*cell, F.ceil(F.col("count") / BLOCK).alias("blocks"))
    paired = (celled.join(crowded, cell).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              # Two blocks are compared with themselves as well as with each other.
              .where("blocks = 1 or own <> other").withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}))
    return paired.select(*cell, "one", "two", "vec_id", "vector").groupBy(*cell, "one", "two").applyInArrow(_cell_links, "a long, b long")


def _count_links(members: pa.Table) -> pa.Table:
    """Links of each vector in one pair of blocks; a vector stands for ``copies`` equal ones."""
    rows, copies, blocks = _unit_rows(members["vector"]), np.asarray(members["copies"]), np.asarray(members["own"])
    counts = np.empty(len(rows), np.int64)
    across = len(np.unique(blocks)) > 1 or members["one"][0].as_py() != members["two"][0].as_py()
    for at in range(0, len(rows), BLOCK):
        part = slice(at, at + BLOCK)
        linked = rows[part] @ rows.T >= LEAST_COSINE
        if across:
            linked &= blocks[part, None] != blocks
        else:
            linked[np.arange(linked.shape[0]), np.arange(at, at + linked.shape[0])] = False
        counts[part] = linked @ copies
    return pa.table({"vec_id": members["vec_id"], "links": pa.array(counts)})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Links and components of vectors with a cosine of at least 0.98: vec_id, n_links, component_id, kept.

    Only vectors of the same non-null label and of equal length are compared.
    Vectors that are null, empty or zero or hold null or non-finite numbers
    link with nothing. One row per input row; columns other than vec_id,
    embedding and label are left out.
    """
    usable = ("label is not null and vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    numbered = vectors.selectExpr("vec_id", "cast(label as long) as label", f"case when {usable} then cast(embedding as array<double>) end as vector")
    # Equal vectors are one, so that a large group of copies costs no more than a single vector.
    distinct = write_and_read(numbered.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                              .withColumn("size", F.size("vector")), "distinct-vectors")
    order = ["pass", "label", "size", "key", "vec_id"]
    hashed = distinct.select("label", "size", "vec_id", "vector").mapInArrow(_keys, "pass int, label long, size int, key long, vec_id long, vector array<double>")
    edges = hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_window_links, "a long, b long")
    edges = edges.union(_crowded_links(distinct, hashed))
    roots = write_and_read(distinct.join(connected_components(edges).withColumnRenamed("node", "vec_id"), "vec_id"), "linked-vectors")

    blocks = roots.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    paired = (roots.join(blocks, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}))
    # Dealt by block pair, so that a large component is compared in many tasks.
    links = (paired.select("root", "one", "two", "own", "vec_id", "copies", "vector").repartition("root", "one", "two").groupBy("root", "one", "two").applyInArrow(_count_links, "vec_id long, links long")
             .groupBy("vec_id").agg(F.sum("links").alias("links")))

    found = distinct.join(roots.select("vec_id", "root"), "vec_id", "left").join(links, "vec_id", "left").select(
        F.col("label").alias("l"), F.col("vector").alias("v"), F.coalesce("root", "vec_id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = numbered.join(found, (numbered["label"] == found["l"]) & (numbered["vector"] == found["v"]), "left")
    component = F.coalesce("root", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates in the embeddings table."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
