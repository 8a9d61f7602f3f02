"""Mix the documents of several sources to target token weights.

Tokens are summed per source, which gives each source's repetition rate: its
target divided by its size.  Every document is taken ``floor(rate)`` times,
plus once more with a probability equal to the fraction, decided by seeded
hashes; the same input gives the same mixture on every run.

The extra copies of a source are drawn in order of size.  Each document's chance
takes up the rest that those before it left, so among documents of similar size
there are as many extra copies as expected, give or take one, and long documents
don't pull a source away from its target.  Large sources are ordered in groups.

Targets share the size of the whole corpus by weight.  A source is repeated at
most ``max_repeats`` times; what it can't take is shared among the others by
weight until no source is above its limit.

Everything runs as DataFrame functions.  Defined results: a null text has no
tokens, a null source is a source of its own and comes last, and a source
without tokens has the target 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import free_name, whole_text
from panelcast.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Documents of a source that are put in order together.
GROUP_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """From ``source, source_size``, one row per source, each source's ``target``.

    The common level ``tokens per weight`` is found on the sources ordered by
    their own limit per weight: all sources before the first one that the level
    does not exceed stay at their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limits = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
    )
    up_to = by_limit.rowsBetween(Window.unboundedPreceding, 0)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    level = (total - F.sum("limit").over(up_to) + F.col("limit")) / F.sum("weight").over(onward)
    return (
        limits.withColumn("level", level)
        .withColumn("common", F.max(F.when(F.col("level") <= F.col("limit_per_weight"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.coalesce("common", F.lit(0.0))).alias("target"))
    )


def copies_to_take(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = 3,
    seed: int = 7,
) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target`` and ``copies``."""
    sized = cut_lineage(
        docs.select(
            F.col(f"`{id_col}`").alias(id_col),
            F.col(f"`{source_col}`").cast("string").alias("source"),
            F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("bigint").alias("size"),
        )
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    group = ["no_source", "named", "cell"]
    at = F.row_number().over(Window.partitionBy(*group).orderBy("size", F.xxhash64(F.lit(seed), id_col), id_col))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *group), 11) / F.lit(float(2**53))
    part = F.col("rate") - F.floor("rate")
    cells = 1 + sized.count() // GROUP_ROWS
    # Nulls match through the pair of columns, which keeps this an equality join.
    key = lambda name: [F.col(name).isNull().alias("no_source"), F.coalesce(name, F.lit("")).alias("named")]
    # In order before the join, so that a large source is spread by its cells.
    placed = sized.select(id_col, "size", *key("source")).withColumn("cell", F.pmod(F.xxhash64(id_col), F.lit(cells))).withColumn("at", at)
    return (
        placed.join(targets.select("source_size", "target", *key("source")), ["no_source", "named"])
        .withColumn("rate", rate)
        .withColumn("copies", F.floor("rate") + F.floor(F.col("at") * part + start) - F.floor((F.col("at") - 1) * part + start))
        .select(id_col, "size", "source_size", "target", "copies")
    )


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixture: each document as often as it is taken, with all its columns."""
    copies, copy = free_name(docs, "copies"), free_name(docs, "copy")
    taken = copies_to_take(docs, id_col, **options).where("copies > 0").select(id_col, F.col("copies").alias(copies))
    return (
        docs.join(taken.dropDuplicates([id_col]), id_col)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture takes."""
    taken = copies_to_take(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
