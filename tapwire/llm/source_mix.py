"""Mix sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times. The
documents of a source stand in a fixed order, short ones first; the running
sum of expected copies, moved by one offset per source, is cut at the whole
numbers, and a document is taken once for each number that its stretch
crosses. So each document comes floor or ceil of its expectation, and because
neighbours have similar lengths, the words taken stay close to the target.

Only built-in functions run. The running sum has two levels, so that a source
with a third of all documents is no single task: documents are numbered within
small cells of similar length and equal hash bucket, and the cells are summed
within the source. Offsets and hashes are fixed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapwire.llm.storage import with_row_keys, write_and_read
from tapwire.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Give each source (columns source, source_size) its target number of words.

    Sources in code point order, null last, take the weights in turn. The
    targets split ``share`` of all words by weight; none exceeds ``most`` times
    its source, and what is cut off goes to the others by weight. That is the
    water level L at which the sum of min(most * size, L * weight) is the total:
    sources fill up in order of size per weight.
    """
    ranked = sizes.withColumn("at", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("at") % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(most)
    rising = Window.orderBy(F.col("fills_at"), F.col("at")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (ranked.withColumns({"weight": weight, "full": full}).withColumn("fills_at", F.col("full") / F.col("weight"))
              .withColumns({"filled": F.coalesce(F.sum("full").over(rising), F.lit(0.0)), "lighter": F.coalesce(F.sum("weight").over(rising), F.lit(0.0)),
                            "total": F.sum("source_size").over(everything) * share, "all_weights": F.sum("weight").over(everything)})
              .withColumn("level", (F.col("total") - F.col("filled")) / (F.col("all_weights") - F.col("lighter"))))
    # The level is that of the first source, in filling order, that it doesn't fill; before it, sources are full.
    reached = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "at", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least("full", F.coalesce(reached, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _order(doc_id: Column) -> Column:
    return F.xxhash64(F.lit("mix"), doc_id)


def mix_sizes(sized: DataFrame) -> DataFrame:
    """Add source_size, target and copies to a table of doc_id, source and size (words, not null)."""
    facts = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(facts.select("source", "source_size"))
    # With a number of buckets near the root of all documents, both cells and lists of cells stay short.
    root = facts.agg(F.ceil(F.sqrt(F.sum("documents"))).alias("buckets"))
    placed = (sized.join(F.broadcast(root)).withColumn("band", F.floor(8 * F.log2(F.col("size") + 1)))
              .withColumn("bucket", F.pmod(_order(F.col("doc_id")), F.coalesce("buckets", F.lit(1)))).drop("buckets"))
    cell = ["source", "band", "bucket"]
    cells = placed.groupBy(cell).agg(F.count("*").alias("in_cell"))
    before = Window.partitionBy("source").orderBy("band", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("in_cell").over(before), F.lit(0)))
    same = lambda a, b, keys: [a[k].eqNullSafe(b[k]) for k in keys]
    inside = Window.partitionBy(cell).orderBy(F.col("size"), _order(F.col("doc_id")), "doc_id")
    numbered = placed.withColumn("number", F.row_number().over(inside))
    ranked = numbered.join(cells, same(numbered, cells, cell)).select(*[numbered[c] for c in sized.columns], (F.col("before") + F.col("number")).alias("rank"))
    joined = ranked.join(targets, same(ranked, targets, ["source"])).select(*[ranked[c] for c in ranked.columns], "source_size", "target")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    offset = F.pmod(F.xxhash64(F.lit("offset"), F.col("source")), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(F.col("rank") * each + offset) - F.floor((F.col("rank") - 1) * each + offset)
    return joined.withColumn("copies", copies).drop("rank")


def sizes(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_report(documents: DataFrame) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, copies, taken.

    One row per input row; a null text has size 0, a null source is a source
    of its own, and columns other than doc_id, source and text are left out.
    Documents without words count as expected once per unit of their source.
    """
    return mix_sizes(write_and_read(sizes(documents), "sizes")).select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of the documents table."""
    return mix_report(read_table(spark, folder, "documents"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns. Rows count each, also those without an id or with a repeated one."""
    numbered, row = with_row_keys(documents, "numbered-documents")
    copies = mix_report(numbered.select(F.col(row).alias("doc_id"), "source", "text")).where("copies > 0").select(F.col("doc_id").alias(row), F.expr("sequence(1, cast(copies as int))").alias(f"{row}_copies"))
    return numbered.join(copies, row).withColumn(f"{row}_copies", F.explode(f"{row}_copies")).select(documents.columns)
