"""Split documents into shards of near-equal size, copies staying together.

Texts are dealt by hash into a fixed number of ordered units, so equal texts
share a unit and the table of unit sizes is bounded whatever the corpus size.
The shards are contiguous runs of units: a binary search finds the smallest
capacity with which a greedy left-to-right fill needs no more shards than
asked for.  Within that capacity the runs are cut as near as possible to equal
shares of what is left, so the last shards don't end up short.  A unit larger than the fair
share of what is left gets a shard of its own first, so one huge group of
copies does not leave other shards empty.

Everything runs as DataFrame and SQL functions.  Defined results: a null text
has no bytes but still costs the per-document overhead and is a copy of the
empty text; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import whole_text
from panelcast.session import cut_lineage

#: Ordered units that texts are dealt into; bounds the table of sizes.
UNITS = 65_536
#: Slot ranges per shard; each is numbered on its own.
CELLS = 1_024
OVERHEAD_BYTES = 16

# One row in, one row out.  ``units`` holds (size, unit) of every unit.  The
# lambda over a one-element array names an intermediate value.
CUT_SQL = """
WITH listed AS (
  SELECT array_sort(collect_list(struct(-size AS size, unit))) AS by_size, sum(size) AS total FROM unit_sizes
), peeled AS (
  SELECT by_size, aggregate(
    slice(by_size, 1, {shards}), struct(total AS left, {shards} AS shards, 0 AS big),
    (s, u) -> IF(s.shards > 1 AND -u.size * s.shards > s.left,
                 struct(s.left + u.size AS left, s.shards - 1 AS shards, s.big + 1 AS big), s)) AS p
  FROM listed
), ordered AS (
  SELECT p, transform(slice(by_size, 1, p.big), u -> u.unit) AS big_units,
         array_sort(transform(slice(by_size, p.big + 1, size(by_size)), u -> struct(u.unit, -u.size AS size))) AS units
  FROM peeled
), bounds AS (
  SELECT *, greatest(CAST(ceil(p.left / p.shards) AS BIGINT), coalesce(array_max(transform(units, u -> u.size)), 0L)) AS low
  FROM ordered
), searched AS (
  SELECT *, aggregate(
    sequence(1, 63), struct(low AS low, 2 * low AS high),
    (s, i) -> IF(s.low >= s.high, s, transform(array((s.low + s.high) DIV 2), c ->
      IF(aggregate(units, struct(1 AS used, 0L AS fill),
                   (g, u) -> IF(g.fill + u.size > c, struct(g.used + 1 AS used, u.size AS fill),
                                struct(g.used AS used, g.fill + u.size AS fill))).used <= p.shards,
         struct(s.low AS low, c AS high), struct(c + 1 AS low, s.high AS high)))[0])).low AS capacity
  FROM bounds
), packed AS (
  -- From the right: what the last 1, 2, ... shards can hold at most, as running totals.
  SELECT *, aggregate(
    reverse(units), struct(CAST(array() AS ARRAY<BIGINT>) AS held, 0L AS fill, 0L AS seen),
    (g, u) -> IF(g.fill + u.size > capacity, struct(array_append(g.held, g.seen) AS held, u.size AS fill, g.seen + u.size AS seen),
                 struct(g.held AS held, g.fill + u.size AS fill, g.seen + u.size AS seen)),
    g -> array_append(g.held, g.seen)) AS held
  FROM searched
)
SELECT big_units, capacity, p.shards AS filled, aggregate(
  units, struct(CAST(array() AS ARRAY<BIGINT>) AS cuts, 0L AS fill, p.left AS rest, p.shards AS shards),
  -- ``rest`` counts from the open shard on and ``shards`` includes it.
  (g, u) -> IF(g.shards > 1 AND g.fill > 0 AND (g.fill + u.size > capacity
                 OR ((2 * g.fill + u.size) * g.shards > 2 * g.rest AND g.rest - g.fill <= held[least(g.shards - 1, size(held)) - 1])),
               struct(array_append(g.cuts, u.unit) AS cuts, u.size AS fill, g.rest - g.fill AS rest, g.shards - 1 AS shards),
               struct(g.cuts AS cuts, g.fill + u.size AS fill, g.rest AS rest, g.shards AS shards))).cuts AS cuts
FROM packed
"""


def _shard_of(unit: Column, cuts: list[int], big_units: list[int], filled: int) -> Column:
    starts = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    big = F.array(*map(F.lit, big_units)).cast("array<bigint>")
    run = F.size(F.filter(starts, lambda start: start <= unit))
    return F.when(F.array_contains(big, unit), F.array_position(big, unit) + filled - 1).otherwise(run).cast("int")


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and its ``slot`` in the shard."""
    spark = docs.sparkSession
    text = whole_text(text_col)
    sized = cut_lineage(
        docs.select(
            F.col(f"`{id_col}`").alias(id_col),
            (F.octet_length(text).cast("bigint") + OVERHEAD_BYTES).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(UNITS)).alias("unit"),
        )
    )
    unit_sizes = sized.groupBy("unit").agg(F.sum("size").alias("size"))
    plan = spark.sql(CUT_SQL.format(shards=int(shards)).replace("unit_sizes", "{unit_sizes}"), unit_sizes=unit_sizes).first()
    placed = sized.withColumn("shard", _shard_of(F.col("unit"), plan.cuts, plan.big_units, plan.filled)).withColumn(
        "cell", F.pmod(F.xxhash64(id_col), F.lit(CELLS))
    )
    # At most shards x CELLS rows, whatever the corpus size.
    offsets = (
        placed.groupBy("shard", "cell")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn(
            "before",
            F.sum("rows").over(Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0))
            - F.col("rows"),
        )
        .drop("rows")
    )
    in_cell = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(id_col, "text_crc32", "size"))
    return (
        placed.withColumn("in_cell", in_cell)
        .join(F.broadcast(offsets), ["shard", "cell"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("before") + F.col("in_cell") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 40 shards with near-equal bytes."""
    placed = balanced_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
