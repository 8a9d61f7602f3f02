"""Helpers to run NumPy code over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from panelcast.session import new_work_dir, ship_package


def whole_text(column: str):
    """A text column as a string, null counting as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with more underscores in front while the rows have a column of that name."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame) -> DataFrame:
    """The rows as a compressed table in the shared work folder, which also cuts their lineage."""
    path = new_work_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with the package's own functions sent along with the task."""
    ship_package()
    return df.mapInArrow(fn, schema)


def add_column(df: DataFrame, name: str, kind: DataType, make: Callable[[], Callable[[pa.RecordBatch], pa.Array]]) -> DataFrame:
    """Append a column computed batch by batch; a column of that name is replaced.

    ``make`` runs once per task and returns the function applied to each batch,
    so that tables and caches are built once.
    """
    kept = df.drop(name)

    def run(batches):
        fn = make()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, fn(batch)], names=[*batch.schema.names, name])

    return map_batches(kept, run, StructType([*kept.schema.fields, StructField(name, kind)]))


def map_runs(df: DataFrame, keys: list[str], order: list[str], fn: Callable[[pa.Table, np.ndarray], pa.Table | None], schema) -> DataFrame:
    """Apply ``fn`` to whole groups of rows, many groups at a time.

    Rows are shuffled by ``keys`` and sorted by ``keys`` and ``order``.  ``fn``
    gets a table of complete groups and the row at which each group starts.
    A task holds one Arrow batch and the group that spans its end, so callers
    keep single groups bounded.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(parts, *keys).sortWithinPartitions(*keys, *order)

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = _starts(pa.Table.from_batches([batch]), keys)
            if held and _same_key(held[-1], batch, keys) and len(starts) == 1:
                held.append(batch)
                continue
            # The group at the batch's end may go on in the next batch.
            cut = int(starts[-1])
            whole = pa.Table.from_batches([*held, batch.slice(0, cut)]) if held or cut else None
            held = [batch.slice(cut)]
            if whole is not None and whole.num_rows and (out := fn(whole.combine_chunks(), _starts(whole, keys))) is not None:
                yield from out.to_batches()
        if held and (out := fn((whole := pa.Table.from_batches(held)).combine_chunks(), _starts(whole, keys))) is not None:
            yield from out.to_batches()

    return map_batches(dealt, run, schema)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Rows of a sorted table whose key differs from the row before."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _same_key(before: pa.RecordBatch, after: pa.RecordBatch, keys: list[str]) -> bool:
    return all(before.column(k)[before.num_rows - 1] == after.column(k)[0] for k in keys)
