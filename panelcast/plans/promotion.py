"""Promotion jobs: pick each series' best runs, compare with the registered champion, register winners.

The run log and the registry are ordinary tables.  A promotion reads both,
decides per series, appends new registry versions for first and improved
series and writes a decision report; repeating it on the updated registry
appends nothing more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from panelcast.operators import runs as R
from panelcast.schemas import MODEL_REGISTRY, RUN_HISTORY
from panelcast.session import cut_lineage, new_work_dir
from panelcast.sources import files
from panelcast.sources.tables import Tables

DEFAULT_EXPERIMENT = R.DEFAULT_EXPERIMENT
REPORT_COLUMNS = ["customer_id", "store_id", "sku", "new_metric", "old_metric", "is_first_model", "status"]


def experiment_runs(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """All runs of one experiment; an experiment without runs is an error."""
    runs = R.experiment_runs(Tables(spark, data_dir).run_history, experiment)
    if runs.limit(1).count() == 0:
        raise ValueError(f"experiment {experiment!r} has no runs")
    return runs


def best_run_per_window(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Lowest-scoring whole run per series and observed validation window of an experiment."""
    return R.best_run_per_window(Tables(spark, data_dir).run_history, experiment)


def latest_run_per_series(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per series, the winner of its latest validation window."""
    return R.latest_run_per_series(R.window_winners(Tables(spark, data_dir).run_history, experiment))


def mean_window_score(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per series, the unweighted mean of its window winners' scores."""
    return R.mean_window_score(R.window_winners(Tables(spark, data_dir).run_history, experiment))


def series_candidates(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per series, the promotion candidate: latest winner with the mean winner score."""
    return R.series_candidates(R.window_winners(Tables(spark, data_dir).run_history, experiment))


def model_identity(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Display name and model address of each promotion candidate."""
    return R.model_identity(series_candidates(spark, data_dir, experiment))


def current_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest registered version of every tagged series."""
    return R.current_champions(Tables(spark, data_dir).model_registry)


def _lookup(runs: DataFrame, registry: DataFrame, experiment: str) -> DataFrame:
    candidates = R.series_candidates(R.window_winners(runs, experiment))
    return R.incumbent_lookup(candidates, R.current_champions(registry), runs)


def incumbent_lookup(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Each candidate with its champion version and the champion run's recorded score."""
    t = Tables(spark, data_dir)
    return _lookup(t.run_history, t.model_registry, experiment)


def decisions_frame(runs: DataFrame, registry: DataFrame, experiment: str) -> DataFrame:
    """Promotion decisions over a run log and a registry, with the candidate run id."""
    return R.promotion_decisions(_lookup(runs, registry, experiment))


def promotion_decisions(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per candidate series: first, improved, rejected or failed."""
    t = Tables(spark, data_dir)
    return decisions_frame(t.run_history, t.model_registry, experiment).select(*REPORT_COLUMNS)


def registry_next_versions(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The registry rows a promotion would append for first and improved series."""
    t = Tables(spark, data_dir)
    return R.registry_next_versions(decisions_frame(t.run_history, t.model_registry, experiment), t.model_registry)


def promote(
    spark: SparkSession,
    runs: DataFrame,
    registry_path: str,
    experiment: str,
    out_dir: str,
    promoted_at: dt.datetime | None = None,
) -> DataFrame:
    """Decide, annotate the chosen runs, append registry versions and write the report.

    Decisions are materialized before the registry is appended to, so the
    returned report describes the registry as it was read.
    """
    winners = R.window_winners(runs, experiment)
    if winners.limit(1).count() == 0:
        raise ValueError(f"experiment {experiment!r} has no scored runs")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(registry_path)
    decisions = cut_lineage(decisions_frame(runs, registry, experiment))
    when = promoted_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # The series mean score is recorded on the chosen run, once.
    notes_path = f"{out_dir}/run_annotations"
    notes = decisions.select(
        "run_id",
        F.lit(experiment).alias("experiment"),
        F.lit("avg_mape").alias("key"),
        F.col("new_metric").cast("string").alias("value"),
        F.lit(when).cast("timestamp").alias("logged_at"),
    )
    if files.path_exists(spark, notes_path):
        notes = cut_lineage(notes.join(spark.read.parquet(notes_path), ["run_id", "experiment", "key", "value"], "left_anti"))
    notes.write.mode("append").parquet(notes_path)
    new_versions = cut_lineage(R.registry_next_versions(decisions, registry, F.lit(when)))
    new_versions.select(*[f.name for f in MODEL_REGISTRY.fields]).write.mode("append").parquet(registry_path)
    report = decisions.select(*REPORT_COLUMNS)
    files.write_csv(report, f"{out_dir}/report-{when:%Y%m%dT%H%M%S%f}", single_file=True, null_value="NA")
    return report


def known_runs(tables: Tables, run_log: str | None = None) -> DataFrame:
    """The run history together with the runs of another log; a run in both is taken from the log."""
    if run_log is None:
        return tables.run_history
    log = tables.spark.read.schema(RUN_HISTORY).parquet(run_log)
    return log.unionByName(tables.run_history.join(log.select("run_id"), "run_id", "left_anti"))


def select_and_promote(
    spark: SparkSession,
    data_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    out_dir: str | None = None,
    registry_path: str | None = None,
    run_log: str | None = None,
) -> DataFrame:
    """Whole promotion job on a run log and a registry.

    ``run_log``, for example the ``runs`` table of a backtest, adds its runs to
    the run history, which holds the scores of earlier champions; without ``registry_path`` a working copy of the registry
    in ``out_dir`` is used.
    """
    t = Tables(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "promotion")
    if registry_path is None:
        registry_path = f"{out_dir}/registry"
        if not files.path_exists(spark, registry_path):
            t.model_registry.write.parquet(registry_path)
    runs = known_runs(t, run_log)
    return promote(spark, runs, registry_path, experiment, out_dir)


def annotated_runs(runs: DataFrame, annotations: DataFrame) -> DataFrame:
    """A run log in which chosen runs carry the latest recorded series mean score as ``avg_mape``."""
    latest = annotations.where(F.col("key") == "avg_mape").groupBy("run_id").agg(F.max_by("value", "logged_at").alias("noted"))
    return runs.join(latest, "run_id", "left").withColumn("avg_mape", F.coalesce("noted", "avg_mape")).select(runs.columns)


def annotate_chosen_runs(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT, out_dir: str | None = None) -> DataFrame:
    """Note each series' mean winner score on its chosen run, and read the run log back.

    Notes are kept beside the log, one per run, and replaced by later ones when
    the log is read; log rows are never rewritten.
    """
    runs = Tables(spark, data_dir).run_history
    path = f"{out_dir or new_work_dir(spark, 'annotations')}/run_annotations"
    notes = R.series_candidates(R.window_winners(runs, experiment)).select(
        "run_id", F.lit("avg_mape").alias("key"), F.col("avg_mape").cast("string").alias("value"), F.current_timestamp().alias("logged_at")
    )
    notes.write.mode("append").parquet(path)
    score = F.col("avg_mape").try_cast("double")
    finite = ~F.isnan(score) & (F.abs(score) != float("inf"))
    return annotated_runs(runs, spark.read.parquet(path)).select(
        "run_id", "experiment", "status", "customer_id", "store_id", "sku", "model_type", "mape", F.when(finite, score).alias("avg_mape")
    )


REPORT_TEXT_SCHEMA = Ty.StructType([Ty.StructField(c, Ty.StringType()) for c in REPORT_COLUMNS])


def comparison_report(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT, out_dir: str | None = None) -> DataFrame:
    """The decision report as people read it: one CSV file with a header, absent scores as NA."""
    out_dir = out_dir or new_work_dir(spark, "report")
    path = f"{out_dir}/comparison"
    decisions = cut_lineage(promotion_decisions(spark, data_dir, experiment))
    files.write_csv(decisions, path, single_file=True, null_value="NA")
    return spark.read.schema(REPORT_TEXT_SCHEMA).option("header", True).option("multiLine", True).options(**files.EXACT_TEXT).csv(path)


def registry_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered versions whose run is missing from the run log or has no score."""
    t = Tables(spark, data_dir)
    return R.registry_orphans(t.model_registry, t.run_history)


def champion_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered version with its run's experiment, model type and score."""
    t = Tables(spark, data_dir)
    return R.champion_lineage(t.model_registry, t.run_history)


def stale_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that were opened and never closed."""
    return R.stale_runs(Tables(spark, data_dir).run_history)


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and model type: runs, finished runs, mean score and windows won."""
    return R.experiment_leaderboard(Tables(spark, data_dir).run_history)


# DuckDB SQL over run_history for the window winners of experiment E.
_WINNERS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, store_id, sku, test_start_dt, test_end_dt ORDER BY mape, run_id) AS rk
  FROM run_history
  WHERE experiment = 'bt_2025_02_multi' AND customer_id IS NOT NULL AND store_id IS NOT NULL AND sku IS NOT NULL
    AND test_start_dt IS NOT NULL AND test_end_dt IS NOT NULL AND mape IS NOT NULL AND NOT isnan(mape)
) WHERE rk = 1
"""

# Lowest-score run per series and observed test window.
BEST_RUN_PER_WINDOW_SQL = f"""
SELECT customer_id, store_id, sku, test_start_dt, test_end_dt, run_id, model_type, mape FROM ({_WINNERS_SQL})
"""

# Winner of each series' latest test window.
LATEST_RUN_PER_SERIES_SQL = f"""
SELECT customer_id, store_id, sku, run_id, test_start_dt, test_end_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, store_id, sku
      ORDER BY CAST(test_end_dt AS DATE) DESC, CAST(test_start_dt AS DATE), run_id) AS rk2
  FROM ({_WINNERS_SQL})
) WHERE rk2 = 1
"""

# Mean winner score per series.
MEAN_WINDOW_SCORE_SQL = f"""
SELECT customer_id, store_id, sku, avg(mape) AS avg_mape, count(*) AS n_windows FROM ({_WINNERS_SQL})
GROUP BY customer_id, store_id, sku
"""

# Promotion candidates: mean winner score and latest winner per series.
SERIES_CANDIDATES_SQL = f"""
SELECT m.customer_id, m.store_id, m.sku, m.avg_mape, l.run_id
FROM ({MEAN_WINDOW_SCORE_SQL}) m JOIN ({LATEST_RUN_PER_SERIES_SQL}) l USING (customer_id, store_id, sku)
"""

# Display name and address per candidate.
MODEL_IDENTITY_SQL = f"""
SELECT customer_id, store_id, sku, run_id, customer_id || '_' || store_id || '_' || sku AS name,
       'runs:/' || run_id || '/model' AS model_uri
FROM ({SERIES_CANDIDATES_SQL})
"""

# Highest tagged version per series.
CURRENT_CHAMPIONS_SQL = """
SELECT customer_id, store_id, sku, name, version, run_id FROM (
  SELECT tag_customer_id AS customer_id, tag_store_id AS store_id, tag_sku AS sku, name, version, run_id,
         row_number() OVER (PARTITION BY tag_customer_id, tag_store_id, tag_sku ORDER BY version DESC, run_id) AS rk
  FROM model_registry
  WHERE tag_customer_id IS NOT NULL AND tag_store_id IS NOT NULL AND tag_sku IS NOT NULL
    AND name = tag_customer_id || '_' || tag_store_id || '_' || tag_sku
) WHERE rk = 1
"""

# Candidates with the champion version and its run's score.
INCUMBENT_LOOKUP_SQL = f"""
SELECT c.customer_id, c.store_id, c.sku, c.avg_mape, c.run_id, ch.version AS champion_version, ch.run_id AS champion_run_id,
       (r.run_id IS NOT NULL) AS champion_run_found,
       CASE WHEN r.mape IS NULL OR isnan(r.mape) THEN NULL ELSE r.mape END AS old_metric
FROM ({SERIES_CANDIDATES_SQL}) c
LEFT JOIN ({CURRENT_CHAMPIONS_SQL}) ch USING (customer_id, store_id, sku)
LEFT JOIN run_history r ON r.run_id = ch.run_id
"""

# Promotion decision per candidate series.
PROMOTION_DECISIONS_SQL = f"""
SELECT customer_id, store_id, sku, avg_mape AS new_metric, old_metric, champion_version IS NULL AS is_first_model,
  CASE WHEN champion_version IS NULL THEN 'first_model_registered'
       WHEN NOT champion_run_found OR old_metric IS NULL THEN 'comparison_failed'
       WHEN champion_run_id = run_id OR avg_mape >= old_metric THEN 'not_registered_worse_or_equal'
       ELSE 'improved_and_registered' END AS status
FROM ({INCUMBENT_LOOKUP_SQL})
"""

# Registered versions whose run is missing or unscored.
REGISTRY_ORPHANS_SQL = """
SELECT g.name, g.version, g.run_id,
  CASE WHEN r.run_id IS NULL THEN 'missing_run' ELSE 'no_score' END AS problem
FROM model_registry g LEFT JOIN run_history r ON r.run_id = g.run_id
WHERE r.run_id IS NULL OR r.mape IS NULL OR isnan(r.mape)
"""

# Every registered version with its run's experiment, model type and score.
CHAMPION_LINEAGE_SQL = """
SELECT g.name, g.version, g.run_id, g.creation_time, r.experiment, r.model_type, r.mape
FROM model_registry g LEFT JOIN run_history r ON r.run_id = g.run_id
"""

# Runs opened and never closed.
STALE_RUNS_SQL = """
SELECT run_id, experiment, start_time, model_type FROM run_history WHERE status = 'RUNNING' OR end_time IS NULL
"""

# All runs of experiment E.
EXPERIMENT_RUNS_SQL = """
SELECT * FROM run_history WHERE experiment = 'bt_2025_02_multi'
"""

# Per experiment and model type: runs, finished runs, mean valid score, windows won.
EXPERIMENT_LEADERBOARD_SQL = """
WITH w AS (
  SELECT experiment, model_type FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment, customer_id, store_id, sku, test_start_dt, test_end_dt ORDER BY mape, run_id) AS rk
    FROM run_history
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sku IS NOT NULL
      AND test_start_dt IS NOT NULL AND test_end_dt IS NOT NULL AND mape IS NOT NULL AND NOT isnan(mape)
  ) WHERE rk = 1
), wins AS (SELECT experiment, model_type, count(*) AS n_wins FROM w GROUP BY ALL)
SELECT s.experiment, s.model_type, s.n_runs, s.n_finished, s.mean_mape, coalesce(wins.n_wins, 0) AS n_wins
FROM (
  SELECT experiment, model_type, count(*) AS n_runs, count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
         avg(CASE WHEN mape IS NULL OR isnan(mape) THEN NULL ELSE mape END) AS mean_mape
  FROM run_history GROUP BY ALL
) s LEFT JOIN wins ON s.experiment = wins.experiment AND s.model_type IS NOT DISTINCT FROM wins.model_type
"""
