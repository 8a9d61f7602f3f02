"""Session helpers: a sensible local session and the shared work folder.

Jobs that write tables (run log, registry, model store, snapshots, exports)
write below one work folder.  On a cluster that folder must be shared
storage, so it is taken from the session: ``panelcast.work.dir`` if set,
otherwise the folder named by ``spark.checkpoint.dir``.  Only a local-mode
session with neither setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "panelcast.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "panelcast") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running panelcast jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root of the folder where jobs keep their tables."""
    configured = _conf(spark, WORK_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/panelcast-work"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the work root for one job run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a reliable checkpoint so a lost executor does not replay the plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_table(df: DataFrame) -> DataFrame:
    """Materialize a table whose size later joins know, so that a small one is sent to the rows of a large one.

    A checkpoint has no known size, and a join with it shuffles both sides.
    """
    path = f"{new_work_dir(df.sparkSession, 'kept')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package() -> None:
    """Send panelcast code with each Python task instead of requiring it on every worker.

    Functions of the package used inside pandas UDFs are pickled by value,
    so executors only need NumPy, pandas and PyArrow.
    """
    from pyspark import cloudpickle

    import panelcast

    cloudpickle.register_pickle_by_value(panelcast)
