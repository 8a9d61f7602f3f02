"""Run-log and registry operators: window winners, candidates, champions and decisions.

The run log holds one row per backtest run; the registry one row per
registered model version.  Winners and champions are top-1 per group,
written as ranked windows (Spark limits each group map-side before the
exchange) or as single ``min_by`` aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.functions.identity import model_name, model_uri
from panelcast.functions.values import is_valid_number

SERIES = ["customer_id", "store_id", "sku"]
TEST_WINDOW = ["test_start_dt", "test_end_dt"]
DEFAULT_EXPERIMENT = "bt_2025_02_multi"

FIRST = "first_model_registered"
IMPROVED = "improved_and_registered"
NOT_REGISTERED = "not_registered_worse_or_equal"
FAILED = "comparison_failed"


def text_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date; malformed text gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(c, "yyyy-MM-dd")


def experiment_runs(runs: DataFrame, experiment: str) -> DataFrame:
    """All runs of one experiment, every column unchanged, whatever the status."""
    return runs.where(F.col("experiment") == F.lit(experiment))


def scored_runs(runs: DataFrame) -> DataFrame:
    """Runs with a full series key, both test dates and a real score."""
    cond = is_valid_number("mape")
    for c in SERIES + TEST_WINDOW:
        cond = cond & F.col(c).isNotNull()
    return runs.where(cond)


def window_winners(runs: DataFrame, experiment: str | None = DEFAULT_EXPERIMENT, by_experiment: bool = False) -> DataFrame:
    """Least-score whole run per series and observed test window, ties to the smallest run_id.

    With ``by_experiment`` the winners are found within every experiment at once.
    """
    scoped = runs if experiment is None else runs.where(F.col("experiment") == F.lit(experiment))
    part = (["experiment"] if by_experiment else []) + SERIES + TEST_WINDOW
    w = Window.partitionBy(*part).orderBy(F.col("mape").asc(), F.col("run_id").asc())
    return scored_runs(scoped).withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") == 1).drop("__rk")


def best_run_per_window(runs: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    return window_winners(runs, experiment).select(*SERIES, *TEST_WINDOW, "run_id", "model_type", "mape")


def latest_run_per_series(winners: DataFrame) -> DataFrame:
    """Winner of the latest test window per series (greatest end; then earliest start, smallest run_id)."""
    w = Window.partitionBy(*SERIES).orderBy(
        text_date("test_end_dt").desc_nulls_last(),
        text_date("test_start_dt").asc_nulls_last(),
        F.col("run_id").asc(),
    )
    return winners.withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") == 1).select(
        *SERIES, "run_id", *TEST_WINDOW
    )


def mean_window_score(winners: DataFrame) -> DataFrame:
    """Unweighted mean of each series' window-winner scores, whatever their model types."""
    return winners.groupBy(*SERIES).agg(F.avg("mape").alias("avg_mape"), F.count(F.lit(1)).alias("n_windows"))


def series_candidates(winners: DataFrame, by_experiment: bool = False) -> DataFrame:
    """Per series: mean winner score and the latest winner, in one aggregation.

    With ``by_experiment`` there is a candidate for each experiment of a series.

    ``min_by`` over (end descending, start ascending, run_id) picks the same
    run as the ranked window of ``latest_run_per_series`` without a second
    exchange or join.
    """
    order = F.struct(
        text_date("test_end_dt").isNull().alias("unreadable"),
        (-F.unix_date(text_date("test_end_dt"))).alias("e"),
        F.unix_date(text_date("test_start_dt")).alias("s"),
        F.col("run_id").alias("r"),
    )
    return winners.groupBy(*(["experiment"] if by_experiment else []), *SERIES).agg(
        F.avg("mape").alias("avg_mape"),
        F.min_by("run_id", order).alias("run_id"),
    )


def model_identity(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        *SERIES,
        "run_id",
        model_name(F.col("customer_id"), F.col("store_id"), F.col("sku")).alias("name"),
        model_uri(F.col("run_id")).alias("model_uri"),
    )


def current_champions(registry: DataFrame) -> DataFrame:
    """Highest registered version per tagged series whose name matches its tags."""
    tags = [F.col("tag_customer_id"), F.col("tag_store_id"), F.col("tag_sku")]
    valid = registry.where(
        tags[0].isNotNull() & tags[1].isNotNull() & tags[2].isNotNull() & (F.col("name") == model_name(*tags))
    ).select(
        F.col("tag_customer_id").alias("customer_id"),
        F.col("tag_store_id").alias("store_id"),
        F.col("tag_sku").alias("sku"),
        "name",
        "version",
        "run_id",
    )
    w = Window.partitionBy(*SERIES).orderBy(F.col("version").desc(), F.col("run_id").asc())
    return valid.withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") == 1).drop("__rk")


def incumbent_lookup(candidates: DataFrame, champions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each candidate with its series' champion version and the champion run's recorded score."""
    champ = champions.select(
        *SERIES, F.col("version").alias("champion_version"), F.col("run_id").alias("champion_run_id")
    )
    scores = runs.select(F.col("run_id").alias("champion_run_id"), F.lit(True).alias("__found"), F.col("mape").alias("__m"))
    out = candidates.join(champ, SERIES, "left").join(scores, "champion_run_id", "left")
    return out.select(
        *SERIES,
        "avg_mape",
        "run_id",
        "champion_version",
        "champion_run_id",
        F.coalesce(F.col("__found"), F.lit(False)).alias("champion_run_found"),
        F.when(is_valid_number("__m"), F.col("__m")).alias("old_metric"),
    )


def promotion_decisions(lookup: DataFrame) -> DataFrame:
    """First, improved, rejected or failed, per candidate series."""
    has_champion = F.col("champion_version").isNotNull() | F.col("champion_run_id").isNotNull()
    status = (
        F.when(~has_champion, F.lit(FIRST))
        .when(~F.coalesce(F.col("champion_run_found"), F.lit(False)) | F.col("old_metric").isNull(), F.lit(FAILED))
        .when((F.col("champion_run_id") == F.col("run_id")) | (F.col("avg_mape") >= F.col("old_metric")), F.lit(NOT_REGISTERED))
        .otherwise(F.lit(IMPROVED))
    )
    return lookup.select(
        *SERIES,
        F.col("avg_mape").alias("new_metric"),
        "old_metric",
        (~has_champion).alias("is_first_model"),
        status.alias("status"),
        "run_id",
    )


def decisions_in_turn(candidates: DataFrame, champions: DataFrame) -> DataFrame:
    """Decide on the candidates of several experiments one after another, each seeing what the earlier ones registered.

    ``candidates`` has ``turn``, ``experiment``, the series, ``avg_mape``, ``run_id``
    and the run's own ``score``; ``champions`` the series, the latest ``version`` of
    its name, ``champion_run_id`` (null: none) and ``old_metric``.  Each series is
    decided by itself, over its candidates in order.
    """
    made = "struct<experiment: string, run_id: string, new_metric: double, old_metric: double, is_first_model: boolean, status: string, version: int>"
    state = f"struct<version: int, run_id: string, metric: double, decisions: array<{made}>>"

    def decide(now: Column, new: Column) -> Column:
        status = (
            F.when(now["run_id"].isNull(), F.lit(FIRST))
            .when(now["metric"].isNull(), F.lit(FAILED))
            .when((now["run_id"] == new["run_id"]) | (new["avg_mape"] >= now["metric"]), F.lit(NOT_REGISTERED))
            .otherwise(F.lit(IMPROVED))
        )
        registered = status.isin(FIRST, IMPROVED)
        version = F.when(registered, now["version"] + 1)
        decision = F.struct(new["experiment"], new["run_id"], new["avg_mape"], now["metric"], now["run_id"].isNull(), status, version).cast(made)
        return F.struct(
            F.coalesce(version, now["version"]),
            F.when(registered, new["run_id"]).otherwise(now["run_id"]),
            F.when(registered, new["score"]).otherwise(now["metric"]),
            F.concat(now["decisions"], F.array(decision)),
        ).cast(state)

    listed = candidates.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct("turn", "experiment", "avg_mape", "run_id", "score"))).alias("new"))
    start = F.struct(F.coalesce("version", F.lit(0)), F.col("champion_run_id"), F.col("old_metric"), F.array().cast(f"array<{made}>")).cast(state)
    decided = listed.join(champions, SERIES, "left").select(*SERIES, F.explode(F.aggregate("new", start, decide)["decisions"]).alias("d"))
    return decided.select("d.experiment", *SERIES, "d.new_metric", "d.old_metric", "d.is_first_model", "d.status", "d.version", "d.run_id")


def registry_next_versions(decisions: DataFrame, registry: DataFrame, created_at: Column | None = None) -> DataFrame:
    """New registry rows for first and improved series: next version number per name."""
    created_at = created_at if created_at is not None else F.current_timestamp()
    chosen = decisions.where(F.col("status").isin(FIRST, IMPROVED)).withColumn(
        "name", model_name(F.col("customer_id"), F.col("store_id"), F.col("sku"))
    )
    latest = registry.groupBy("name").agg(F.max("version").alias("__v"))
    return chosen.join(latest, "name", "left").select(
        "name",
        (F.coalesce(F.col("__v"), F.lit(0)) + 1).cast("int").alias("version"),
        "run_id",
        model_uri(F.col("run_id")).alias("source"),
        F.col("customer_id").alias("tag_customer_id"),
        F.col("store_id").alias("tag_store_id"),
        F.col("sku").alias("tag_sku"),
        created_at.cast("timestamp").alias("creation_time"),
    )


def registry_orphans(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Registered versions whose run is missing or has no score."""
    r = runs.select("run_id", F.lit(True).alias("__found"), F.col("mape").alias("__m"))
    j = registry.join(r, "run_id", "left")
    problem = F.when(F.col("__found").isNull(), F.lit("missing_run")).when(~is_valid_number("__m"), F.lit("no_score"))
    return j.select("name", "version", "run_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def champion_lineage(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Every registered version with its run's experiment, model type and score."""
    r = runs.select("run_id", "experiment", "model_type", "mape")
    return registry.join(r, "run_id", "left").select(
        "name", "version", "run_id", "creation_time", "experiment", "model_type", "mape"
    )


def stale_runs(runs: DataFrame) -> DataFrame:
    """Runs opened and never closed."""
    return runs.where((F.col("status") == "RUNNING") | F.col("end_time").isNull()).select(
        "run_id", "experiment", "start_time", "model_type"
    )


def experiment_leaderboard(runs: DataFrame) -> DataFrame:
    """Per experiment and model type: runs, finished runs, mean valid score and windows won."""
    stats = runs.groupBy("experiment", "model_type").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == "FINISHED").alias("n_finished"),
        F.avg(F.when(is_valid_number("mape"), F.col("mape"))).alias("mean_mape"),
    )
    wins = (
        window_winners(runs, experiment=None, by_experiment=True)
        .groupBy("experiment", "model_type")
        .agg(F.count(F.lit(1)).alias("n_wins"))
    )
    s, w = stats.alias("s"), wins.alias("w")
    cond = (F.col("s.experiment") == F.col("w.experiment")) & F.col("s.model_type").eqNullSafe(F.col("w.model_type"))
    return s.join(w, cond, "left").select(
        F.col("s.experiment").alias("experiment"),
        F.col("s.model_type").alias("model_type"),
        "n_runs",
        "n_finished",
        "mean_mape",
        F.coalesce(F.col("n_wins"), F.lit(0)).cast("bigint").alias("n_wins"),
    )
