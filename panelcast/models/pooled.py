"""One regression forest for the rows of many series together.

The rows stay where they are: Spark sums the split statistics of binned features at
each level of the trees, so no task ever holds the pool.  A leaf holds at least one
row in ``MAX_LEAVES``, which bounds the forest however large the pool is, and at
least ``SMALLEST_LEAF``, as smaller ones only follow the noise of other series.

The same rows give the same forest, whatever their order.  Rows are laid out by what
they hold before trees draw from them, and labels are kept in steps that add up
exactly in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.forest import DEFAULT_TREES
from panelcast.schemas import FEATURES, LABEL

MAX_LEAVES = 4_096
SMALLEST_LEAF = 3
#: A split must lower the variance within a node by this share of the pool's variance.
LEAST_GAIN = 1e-4
#: Depth at which Spark's trees end.
MAX_DEPTH = 30
BINS = 64
#: Split statistics that a task holds at once.
TASK_MB = 64
LABEL_STEPS = 1_024
#: Equal rows that stay together when rows are laid out.
PIECE = 1_000


def laid_out(rows: DataFrame) -> DataFrame:
    """The same rows, spread and ordered by their values; many equal rows are spread in pieces."""
    columns = rows.columns
    first = F.col("piece") * PIECE
    pieces = rows.groupBy(*columns).count().withColumn("piece", F.explode(F.sequence(F.lit(0), F.expr(f"int((count - 1) div {PIECE})"))))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pieces.repartition(parts, *columns, "piece").sortWithinPartitions(*columns, "piece")
    copies = F.array_repeat(F.lit(0), F.least(F.lit(PIECE), F.col("count") - first).cast("int"))
    return spread.withColumn("copy", F.explode(copies)).select(*columns)


def pooled_forecasts(train: DataFrame, rows: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, n_trees: int = DEFAULT_TREES) -> DataFrame:
    """``rows`` with ``yhat`` from a forest grown on all of ``train``, which must have a row; no value may be missing."""
    facts = train.agg(F.count("*").alias("n"), F.avg(label).alias("mean"), F.min(label).alias("least"), F.max(label).alias("most"), F.var_pop(label).alias("variance")).first()
    middle = round(facts["mean"])
    # A tree that happens to draw no row forecasts 0, so labels are counted from the middle.
    steps = (F.round((F.col(label) - middle) * LABEL_STEPS) / LABEL_STEPS).alias("__label")
    vectors = VectorAssembler(inputCols=list(features), outputCol="__features")
    forest = RandomForestRegressor(
        featuresCol="__features",
        labelCol="__label",
        predictionCol="__offset",
        numTrees=n_trees,
        featureSubsetStrategy="all",
        maxDepth=MAX_DEPTH,
        maxBins=BINS,
        minInstancesPerNode=max(SMALLEST_LEAF, facts["n"] // MAX_LEAVES),
        minInfoGain=LEAST_GAIN * facts["variance"],
        maxMemoryInMB=TASK_MB,
        cacheNodeIds=True,  # otherwise each pass walks every row down every tree again
        seed=0,
    )
    model = forest.fit(vectors.transform(laid_out(train.select(*features, steps))))
    yhat = F.least(F.greatest(F.col("__offset") + middle, F.lit(facts["least"])), F.lit(facts["most"]))
    return model.transform(vectors.transform(rows)).withColumn("yhat", yhat).drop("__features", "__offset")
