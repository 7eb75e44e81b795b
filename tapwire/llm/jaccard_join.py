"""Exact similarity join of documents on their sets of five-word shingles.

Two documents link when their sets have a Jaccard similarity of 0.75 or more.
The join is size-aware. Small sets list all their subsets of the size that a
link needs, so that two of them meet in an equal subset. Large sets scan
inverted lists instead: of a set of n shingles the rarest ``n - ceil(0.75 n) +
1`` are listed, and any two linked sets share one of them. The boundary is the
size up to which the subsets cost less than the lists.

Equal sets count as one node, by a 64-bit hash of the whole set. Nodes of one
list are first compared with one leader of the list. Only nodes that are then
still in different components are compared with each other, so that a group of
thousands of near copies needs no pairs among its members and no link between
components is lost. A bit sketch, which never underestimates a similarity,
saves most comparisons; the others compare whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapwire.llm.components import connected_components
from tapwire.llm.id_filter import may_hold, name_filter
from tapwire.llm.storage import release_memory, with_row_keys, write_and_read
from tapwire.llm.words import mix, runs, text_slices
from tapwire.sources.tables import read_table

SHINGLE_WORDS = 5
#: The least number of bits in a sketch. Larger sets take a bit or two per shingle, so that theirs tell as much.
LEAST_SKETCH = 1024
#: Shingles whose frequency is known to all tasks (5 bytes each). It only orders them: a longer table makes shorter inverted lists.
KNOWN_COMMON = 1 << 22
#: Shingles that one task counts together before it reports the repeated ones.
COUNTED_TOGETHER = 1 << 22


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's index and its sorted distinct shingle hashes; a text of one to four words is one shingle."""
    for start, text in text_slices(texts):
        hashes = text.word_hashes()
        found, first = runs(hashes, text.word_rows, SHINGLE_WORDS)
        bounds = np.searchsorted(text.word_rows[first], np.arange(text.n_rows + 1))
        word_bounds = np.concatenate(([0], np.cumsum(text.n_words)))
        for row, n in enumerate(text.n_words):
            if n >= SHINGLE_WORDS:
                own = np.sort(found[bounds[row] : bounds[row + 1]])
                yield start + row, own[np.append(True, own[1:] != own[:-1])]
            elif n:
                own = hashes[word_bounds[row] : word_bounds[row + 1]]
                yield start + row, runs(own, np.zeros(n, np.int64), int(n))[0]
            else:
                yield start + row, np.empty(0, np.uint64)


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit name for a whole set."""
    total = (shingles * (shingles >> np.uint64(32) | np.uint64(1))).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """Parity bits, a power of two of them: two sketches differ in at most as many bits as their sets differ in shingles."""
    size = max(LEAST_SKETCH, 1 << len(shingles).bit_length())
    bits = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % size, minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, and one with its count per shingle that occurs again nearby."""
    schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("sketch", pa.list_(pa.int64()))])
    pending, size = [], 0

    def repeated() -> pa.RecordBatch:
        every = np.concatenate(pending or [np.empty(0, np.uint64)])
        pending.clear()
        every.sort()
        keys, counts = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        keys, counts = keys.view(np.int64), counts + 1
        return pa.RecordBatch.from_arrays([pa.nulls(len(keys), pa.int64()), pa.array(keys), pa.array(counts), pa.nulls(len(keys), schema.types[3])], schema=schema)

    for batch in batches:
        nodes, sizes, sketches = [], [], []
        for _, shingles in shingle_sets(batch["text"]):
            nodes.append(node_of(shingles))
            sizes.append(len(shingles))
            sketches.append(sketch_of(shingles))
            pending.append(shingles)
            size += len(shingles)
            if size > COUNTED_TOGETHER:
                yield repeated()
                size = 0
        flat = pa.array(np.concatenate(sketches) if sketches else np.empty(0, np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sketches)], dtype=np.int32)), flat)
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), lists], schema=schema)
    yield repeated()
    release_memory()


def _common_shingles(repeats: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """The most frequent shingles with the level of their frequency; and the sum of all squared frequencies.

    A shingle goes by the upper half of its hash here. Others that share it are ordered alike everywhere, which is all that matters.
    Levels are powers of two. Whole levels are taken from the top while they fit into KNOWN_COMMON.
    """
    counts = repeats.groupBy("node").agg(F.sum("n").alias("n")).withColumn("level", F.log2("n").cast("int"))
    counts = write_and_read(counts, "shingle-counts")
    room, lowest, squares = KNOWN_COMMON, 64, 0.0
    for level, keys, square in counts.groupBy("level").agg(F.count("*"), F.sum(F.col("n").cast("double") * F.col("n"))).orderBy(F.desc("level")).collect():
        squares += square
        room -= keys
        lowest = level if room >= 0 else lowest
    known = counts.where(F.col("level") >= lowest).select(F.shiftrightunsigned("node", 32).alias("half"), F.col("level").cast("byte")).toArrow()
    keys = np.asarray(known["half"], np.int64).astype(np.uint32)
    order = np.argsort(keys, kind="stable")
    return keys[order], np.asarray(known["level"], np.uint8)[order], squares


def required_overlap(a: int, b: int) -> int:
    """Shingles that sets of a and b shingles must share to link."""
    return -(-3 * (a + b) // 7)


def subset_sizes(n: int, boundary: int) -> list[int]:
    """Overlaps that a set of n shingles may need with another of at most ``boundary``."""
    return sorted({required_overlap(n, b) for b in range(-(-3 * n // 4), min(4 * n // 3, boundary) + 1)})


def prefix_length(n: int) -> int:
    return n - -(-3 * n // 4) + 1


def size_boundary(list_length: float) -> int:
    """The largest size whose subsets cost no more than scanning its lists of the given mean length."""
    n = 1
    while sum(math.comb(n + 1, c) for c in subset_sizes(n + 1, n + 1)) <= prefix_length(n + 1) * list_length:
        n += 1
    return n


def level_lookup(common: np.ndarray, levels: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the levels of shingles, 0 for those that aren't common."""
    # Most shingles are rare. The first bits of their hashes tell that of nearly all, without a search in the long table.
    some = np.zeros(1 << 25, bool)
    some[common >> np.uint32(7)] = True

    def level_of(shingles: np.ndarray) -> np.ndarray:
        level = np.zeros(len(shingles), np.uint8)
        halves = (shingles >> np.uint64(32)).astype(np.uint32)
        likely = np.flatnonzero(some[halves >> np.uint32(7)])
        if len(likely):
            halves = halves[likely]
            at = np.minimum(np.searchsorted(common, halves), len(common) - 1)
            level[likely] = np.where(common[at] == halves, levels[at], 0)
        return level

    return level_of


def signatures(shingles: np.ndarray, boundary: int, level: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys under which a set is listed: subsets if it is small, its rarest shingles if it may meet a large set.

    Also the place of each key in the set's order (0 for subsets), and how common the set's shingles are.
    """
    n, parts, places = len(shingles), [], []
    if n <= boundary:
        for c in subset_sizes(n, boundary):
            chosen = np.array(list(combinations(range(n), c)))
            parts.append(mix(mix(shingles)[chosen].sum(axis=1, dtype=np.uint64) + np.uint64(c)))
            places.append(np.zeros(len(chosen), np.int32))
    if 4 * n // 3 > boundary:
        parts.append(shingles[np.argsort(level, kind="stable")[: prefix_length(n)]])
        places.append(np.arange(1, prefix_length(n) + 1, dtype=np.int32))
    return np.concatenate(parts), np.concatenate(places), int(1000 * level.mean())


def _listings(boundary: int, common: np.ndarray, levels: np.ndarray):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        level_of = level_lookup(common, levels)
        for batch in batches:
            keys, places, nodes = [], [], []
            for _, shingles in shingle_sets(batch["text"]):
                if len(shingles) and (node := node_of(shingles)) not in seen:
                    seen.add(node)
                    own, at, centre = signatures(shingles, boundary, level_of(shingles))
                    keys.append(own)
                    places.append(at)
                    nodes.append((node, len(shingles), centre, len(own)))
            if keys:
                node, n, centre, each = np.array(nodes, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(places)), *(pa.array(np.repeat(c, each)) for c in (node, n.astype(np.int32), centre.astype(np.int32)))],
                    names=["key", "at", "node", "n", "centre"])
                del keys, places, nodes
        release_memory()

    return listed


#: Whether two entries of one list can be the first shingle that two linked sets share: behind it, both hold all others that a link needs.
MAY_LINK = """4 * least(n, other_n) >= 3 * greatest(n, other_n) and
    at + ceil(3 * (n + other_n) / 7) <= n + 1 and other_at + ceil(3 * (n + other_n) / 7) <= other_n + 1"""


def _chosen_sets(table: np.ndarray, wanted: np.ndarray):
    """Shingle sets of the documents whose id passes the filter ``wanted``, and node ^ doc_id the filter ``table``."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["doc_id"].fill_null(0))
            # Few documents stand in a candidate pair: most texts are left out before their shingles are made.
            held = may_hold(wanted, ids ^ (ids >> 17))
            ids, nodes, sets = ids[held].tolist(), [], []
            for row, shingles in shingle_sets(batch["text"].filter(pa.array(held))):
                node = node_of(shingles)
                if int(table[(name := node ^ ids[row]) & 1048575]) >> (name >> 20 & 63) & 1:
                    nodes.append(node)
                    sets.append(shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])
        release_memory()

    return chosen


def _sets_of(documents: DataFrame, names: DataFrame) -> DataFrame:
    """Whole shingle sets (node, shingles), each from the one document that stands for its copies; names: node and name (node ^ doc_id) of these."""
    # Spark numbers rows from a multiple of 2 ** 33 in each partition, so the upper bits of an id have to tell too.
    wanted = name_filter(names.selectExpr("node ^ name as id").selectExpr("id ^ shiftright(id, 17) as name"))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_chosen_sets(name_filter(names), wanted), "node long, shingles array<long>")


def _folded(sketch: str, other: str) -> str:
    """The sketch at the other's length. Sets that may link differ by a third in size, so theirs has the same length or half of it."""
    return f"""if(size({sketch}) > size({other}),
        zip_with(slice({sketch}, 1, size({other})), slice({sketch}, size({other}) + 1, size({other})), (x, y) -> x ^ y), {sketch})"""


#: How many bits of two sketches differ.
SKETCH_DISTANCE = f"""aggregate(zip_with({_folded("sketch_a", "sketch_b")}, {_folded("sketch_b", "sketch_a")}, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"""


def _linked(documents: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the candidate pairs (a, b) whose sets have a similarity of 0.75 or more."""
    sketches = nodes.select("node", "n", "sketch", F.expr("node ^ coalesce(doc_id, 0)").alias("name"))
    possible = (pairs.join(sketches.toDF("a", "n_a", "sketch_a", "name_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b", "name_b"), "b")
                .where(f"7 * {SKETCH_DISTANCE} <= n_a + n_b"))
    possible = write_and_read(possible.select("a", "b", "name_a", "name_b"), "candidate-pairs")
    sets = _sets_of(documents, possible.selectExpr("inline(array(named_struct('node', a, 'name', name_a), named_struct('node', b, 'name', name_b)))"))
    both = possible.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return write_and_read(shared.where("100 * shared >= 75 * (sizes - shared)").select("a", "b"), "links")


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Components of linked documents: doc_id, n_shingles, component_id, one row per input row.

    Uses doc_id and text only. component_id is the smallest doc_id that links
    reach. Texts without a word are null, empty or blank: they have no
    shingles and form components of their own.
    """
    profiles = write_and_read(documents.select("doc_id", "text").mapInArrow(_profiles, "doc_id long, node long, n long, sketch array<long>"), "profiles")
    own, repeats = profiles.where("sketch is not null"), profiles.where("sketch is null")
    common, levels, squares = _common_shingles(repeats)
    total = own.agg(F.sum("n")).first()[0] or 1
    nodes = write_and_read(own.where("n > 0").dropDuplicates(["node"]), "nodes")

    listed = documents.select("text").mapInArrow(_listings(size_boundary(1 + squares / total), common, levels), "key long, at int, node long, n int, centre int")
    by_key = Window.partitionBy("key")
    # The original of many near copies has no rare shingles of its own, so it leads their lists.
    lists = (listed.withColumn("leader", F.max(F.struct("centre", "node", "n", "at")).over(by_key)).withColumns({"least": F.min("node").over(by_key), "most": F.max("node").over(by_key)})
             .where("least <> most").select("key", "at", "node", "n", F.col("leader.node").alias("leader"), F.col("leader.n").alias("other_n"), F.col("leader.at").alias("other_at")))
    lists = write_and_read(lists, "inverted-lists")

    to_leader = lists.where(f"node <> leader and {MAY_LINK}").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = _linked(documents, nodes, to_leader)

    roots = connected_components(links)
    rooted = lists.join(roots, "node", "left").select("key", "at", "node", "n", F.coalesce("root", "node").alias("root"))
    rooted = rooted.withColumns({"least": F.min("root").over(by_key), "most": F.max("root").over(by_key)}).where("least <> most").select("key", "at", "node", "n", "root")
    rooted = write_and_read(rooted, "mixed-lists")
    main = rooted.groupBy("key", "root").count().groupBy("key").agg(F.max_by("root", "count").alias("main"))
    rest = rooted.join(main, "key").where("root <> main").select("key", F.col("at").alias("other_at"), F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("root").alias("other_root"))
    across = rest.join(rooted, "key").where(f"root <> other_root and {MAY_LINK}").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    roots = connected_components(links.union(_linked(documents, nodes, across)))

    rooted = own.join(roots, "node", "left").select("doc_id", "n", F.when(F.col("n") > 0, F.coalesce("root", "node")).alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rooted.join(smallest.where("root is not null"), "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents in the documents table."""
    return near_duplicate_components(read_table(spark, folder, "documents"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each component, that with the smallest id, with all its columns.

    Rows are told apart also where ids are missing or repeated: of copies with
    one id, or without any, one stays, and a different text with the id of a
    dropped copy stays too. An id counts as smaller than none.
    """
    numbered, row = with_row_keys(documents, "numbered-documents")
    found = near_duplicate_components(numbered.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row)
    kept = found.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(first).select(row)
    return numbered.join(kept, row, "left_semi").select(documents.columns)
