"""Whole jobs: file round trips, fingerprints, idempotent appends, resumable streams, plan shape."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.operators.fingerprint import dataset_fingerprint
from panelcast.plans import backtest, preparation, promotion
from panelcast.schemas import PREPARED, RUN_HISTORY
from panelcast.session import cut_lineage, keep_table
from panelcast.sources import files
from panelcast.streaming import orders as streaming_orders
from tests.frames import spark_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="panelcast-test-")


def test_csv_roundtrip_keeps_codes_nulls_and_text(spark):
    # Made-up product codes chosen to trip type inference and null handling.
    rows = [("007", "NA", "O'X-01", 1.0), ("A_V2", "", "크림 Crème", None), (None, "s", "x", float("1e-310"))]
    df = spark.createDataFrame(rows, "a string, b string, c string, v double")
    path = scratch() + "/csv"
    files.write_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    assert spark_rows(back) == spark_rows(df)


def test_catalog_json_roundtrip_keeps_empty_and_null_lists(spark):
    df = spark.createDataFrame(
        [("c", "s", "x", [], "p", None), ("c", "s", "y", None, "p", None), ("c", "s", "ü", ["a", "a"], "p", "m.py")],
        "customer_id string, store_id string, sku string, model_type array<string>, dat_preprocessing string, custom_module_path string",
    )
    path = scratch() + "/json"
    files.write_json(df, path)
    back = files.read_json(spark, path, df.schema)
    assert spark_rows(back) == spark_rows(df)


def test_fingerprint_ignores_order_and_sees_every_change(spark):
    base = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", None)], "i int, s string, v double")
    fp = dataset_fingerprint(base).first()
    shuffled = base.repartition(3).orderBy(F.desc("i"))
    assert dataset_fingerprint(shuffled).first().fingerprint == fp.fingerprint
    repeated = base.unionByName(base.limit(1))
    assert dataset_fingerprint(repeated).first().fingerprint != fp.fingerprint
    swapped = spark.createDataFrame([(1, None, 1.0), (2, "a", 2.0), (3, "c", None)], "i int, s string, v double")
    assert dataset_fingerprint(swapped).first().fingerprint != fp.fingerprint
    assert fp.n_rows == 3


def test_snapshot_read_falls_back_and_fails_without_copies(spark, sf0001):
    out = scratch()
    df = preparation.dataset_snapshot_read(spark, sf0001, version="v7", out_dir=out)
    assert df.count() == preparation.prepared_frame(spark, sf0001).count()
    working = out + "/working"
    spark.createDataFrame([], PREPARED).write.parquet(working)
    assert files.read_dataset_version(spark, PREPARED, out + "/snapshots", "v7", working).count() == 0
    with pytest.raises(FileNotFoundError):
        files.read_dataset_version(spark, PREPARED, out + "/snapshots", "v8", out + "/absent")


def test_prepare_dataset_writes_snapshot_and_csv(spark, sf0001):
    out = scratch()
    snap = preparation.prepare_dataset(spark, sf0001, version="v1", out_dir=out)
    assert os.path.isdir(out + "/snapshots/version=v1")
    csv = files.read_csv(spark, out + "/export/version=v1", PREPARED)
    assert spark_rows(csv) == spark_rows(snap)
    export = out + "/export/version=v1"
    first_part = sorted(p for p in os.listdir(export) if p.endswith(".csv"))[0]
    header = open(os.path.join(export, first_part)).readline()
    assert header.strip().split(",") == [f.name for f in PREPARED.fields]


def test_promotion_appends_once(spark, sf001):
    out = scratch()
    registry = out + "/registry"
    spark.read.parquet(f"{sf001}/model_registry.parquet").write.parquet(registry)
    before = spark.read.parquet(registry).count()
    first = promotion.select_and_promote(spark, sf001, out_dir=out, registry_path=registry).collect()
    promoted = {(r.customer_id, r.store_id, r.sku) for r in first if r.status in ("first_model_registered", "improved_and_registered")}
    assert promoted
    after = spark.read.parquet(registry).count()
    assert after == before + len(promoted)
    second = promotion.select_and_promote(spark, sf001, out_dir=out, registry_path=registry).collect()
    assert spark.read.parquet(registry).count() == after
    again = {(r.customer_id, r.store_id, r.sku): r.status for r in second}
    assert all(again[k] == "not_registered_worse_or_equal" for k in promoted)
    reports = sorted(p for p in os.listdir(out) if p.startswith("report-"))
    assert len(reports) == 2
    csv = [p for p in os.listdir(os.path.join(out, reports[0])) if p.endswith(".csv")]
    assert len(csv) == 1
    text = pd.read_csv(os.path.join(out, reports[0], csv[0]), dtype=str, keep_default_na=False)
    assert list(text.columns) == promotion.REPORT_COLUMNS
    assert (text.old_metric == "NA").sum() == sum(1 for r in first if r.old_metric is None)


def test_promotion_fails_without_scored_runs(spark, sf001):
    with pytest.raises(ValueError):
        promotion.select_and_promote(spark, sf001, experiment="no-such-experiment", out_dir=scratch())
    with pytest.raises(ValueError):
        promotion.experiment_runs(spark, sf001, experiment="no-such-experiment")


def test_runs_append_is_idempotent(spark, sf0001):
    out = scratch()
    log = backtest.runs_append(spark, sf0001, experiment="E1", out_dir=out)
    history = spark.read.parquet(f"{sf0001}/run_history.parquet").count()
    new = log.where(F.col("experiment") == "E1")
    assert log.count() == history + new.count() and new.count() > 0
    assert new.select("run_id").distinct().count() == new.count()
    again = spark.read.schema(RUN_HISTORY).parquet(out + "/runs")
    backtest.append_runs(spark, again, out + "/runs")
    assert spark.read.parquet(out + "/runs").count() == log.count()


def test_run_backtest_logs_every_task_once(spark, sf001):
    out = scratch()
    runs = backtest.run_backtest(spark, sf001, experiment="E", out_dir=out)
    tasks = backtest.expand_tasks(spark, sf001).select(*backtest.FIT_KEY).distinct().count()
    assert runs.count() == tasks
    statuses = {r.status for r in runs.collect()}
    assert statuses <= {"FINISHED", "FAILED"} and "FINISHED" in statuses
    failed = runs.where(F.col("status") == "FAILED").collect()
    assert all(r.error and r.mape is None for r in failed)
    models = spark.read.parquet(out + "/models")
    finished = runs.where(F.col("status") == "FINISHED").select("run_id")
    assert finished.join(models, "run_id", "left_anti").count() == 0
    # A retry of the same backtest on the same data appends nothing.
    n_logged = spark.read.parquet(out + "/runs").count()
    backtest.run_backtest(spark, sf001, experiment="E", out_dir=out)
    assert spark.read.parquet(out + "/runs").count() == n_logged


def _split_orders(spark, data_dir, parts):
    """The order-line table as several files, to feed a stream in steps."""
    src = scratch()
    table = pq.read_table(f"{data_dir}/integrated_orders_item.parquet")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    return src, paths


def test_stream_counts_resume_without_double_counting(spark, odd):
    from panelcast.operators import orders as O
    from panelcast.sources.tables import Tables
    from panelcast.sources.tenants import tenant_lists

    src, paths = _split_orders(spark, odd, 3)
    hold = scratch()
    os.rename(paths[2], os.path.join(hold, "part-2.parquet"))
    out = scratch()
    c, s = tenant_lists(Tables(spark, odd).selection)
    for _ in range(2):
        lines = streaming_orders.order_line_stream(spark, src, max_files_per_trigger=1)
        streaming_orders.run_daily_counts(streaming_orders.daily_counts_stream(lines, c, s), out + "/counts", out + "/ckpt")
    os.rename(os.path.join(hold, "part-2.parquet"), paths[2])
    lines = streaming_orders.order_line_stream(spark, src, max_files_per_trigger=1)
    streaming_orders.run_daily_counts(streaming_orders.daily_counts_stream(lines, c, s), out + "/counts", out + "/ckpt")
    got = streaming_orders.read_daily_counts(spark, out + "/counts")
    batch = O.daily_order_counts(O.scan_order_lines(spark.read.parquet(f"{odd}/integrated_orders_item.parquet"), c, s))
    assert spark_rows(got) == spark_rows(batch.select("order_date", "sku", "count"))


def test_stream_dedup_keeps_one_row_per_line(spark, odd):
    src, _ = _split_orders(spark, odd, 4)
    out = scratch()
    df = streaming_orders.stream_order_lines_dedup(spark, odd, out_dir=out, source=src)
    raw = spark.read.parquet(f"{odd}/integrated_orders_item.parquet")
    assert df.count() == raw.select("order_id", "line_no").distinct().count()
    assert df.groupBy("order_id", "line_no").count().where("count > 1").count() == 0
    again = streaming_orders.order_line_stream(spark, src)
    streaming_orders.run_dedup(again, out + "/lines", out + "/checkpoint")
    assert spark.read.parquet(out + "/lines").count() == df.count()


def test_prepare_plan_pushes_filters_and_stays_in_the_jvm(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = preparation.prepared_frame(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [p for p in plan.split("PushedFilters: ")[1:]]
    assert len(pushed) == 2
    for scan in pushed:
        filters = scan[: scan.index("ReadSchema")]
        assert "In(customer_id, [" in filters and "In(store_id, [" in filters
        assert "LessThan(forecast_dt,2025-02-01)" in filters
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_stored_models_predict_what_was_logged(spark, sf001):
    out = scratch()
    store = backtest.model_store(spark, sf001, out_dir=out).collect()
    assert store and {r.model_type for r in store} >= {"linear_regression", "random_forest", "prophet_test"}
    runs = {r.run_id: r for r in spark.read.parquet(f"{out}/run_details").collect()}
    assert all(r.same and r.n_val > 0 and abs(r.mse - runs[r.run_id].mse) <= 1e-6 * max(1, r.mse) for r in store)


def test_stored_models_lie_in_small_files(spark, sf0001, monkeypatch):
    monkeypatch.setattr(backtest, "MODELS_PER_FILE", 1)
    out = scratch()
    backtest.run_backtest(spark, sf0001, families=["linear"], out_dir=out)
    sizes = [pq.read_metadata(f"{out}/models/{name}").num_rows for name in os.listdir(f"{out}/models") if name.endswith(".parquet")]
    assert sum(sizes) > 1 and max(sizes) == 1


def test_kept_table_is_sent_to_the_rows_of_a_large_one(spark):
    large = cut_lineage(spark.range(1000))
    joined = large.join(keep_table(spark.range(3)), "id", "left_semi")
    assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 3


def test_resume_runs_only_pending_tasks(spark, sf0001):
    out = scratch()
    log = out + "/log"
    spark.read.parquet(f"{sf0001}/run_history.parquet").write.parquet(log)
    before = spark.read.parquet(log).collect()
    pending = backtest.resume_backtest(spark, sf0001, experiment="bt_2025_02_multi").count()
    new = backtest.run_pending(spark, sf0001, "bt_2025_02_multi", log, out_dir=out + "/work")
    after = spark.read.parquet(log)
    assert after.count() == len(before) + new.count()
    assert 0 < new.count() <= pending
    kept = after.join(spark.createDataFrame(before, after.schema).select("run_id"), "run_id", "left_semi")
    assert spark_rows(kept) == spark_rows(spark.createDataFrame(before, after.schema))


def test_prepared_rows_do_not_depend_on_input_order_or_partitioning(spark, odd):
    from panelcast.operators.prepare import prepare_frame
    from panelcast.sources.tables import Tables
    from panelcast.sources.tenants import tenant_lists

    t = Tables(spark, odd)
    c, s = tenant_lists(t.selection)
    base = prepare_frame(t.sellout_timeseries, t.sellout_derived, c, s)
    shuffled = prepare_frame(
        t.sellout_timeseries.repartition(7).orderBy(F.rand(3)),
        t.sellout_derived.repartition(5).orderBy(F.rand(4)),
        c,
        s,
    )
    assert spark_rows(base) == spark_rows(shuffled)
