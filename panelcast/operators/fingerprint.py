"""Order-independent fingerprint of a DataFrame's rows.

Each row is rendered as canonical JSON (nulls written out, so a null is
never confused with a value), hashed twice with different salts to two
64-bit values, and the hashes are summed exactly as decimals.  Sums do not
depend on row order or partitioning, every repeated row adds again, and the
partial sums combine map-side, so the job is one scan and a tiny exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dataset_fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``fingerprint`` (hex text) and ``n_rows``."""
    canon = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    h1 = F.xxhash64(F.lit("fp-a"), canon).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("fp-b"), canon).cast("decimal(20,0)")
    agg = df.select(h1.alias("h1"), h2.alias("h2")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("h1"), F.lit(0)).cast("decimal(38,0)").alias("s1"),
        F.coalesce(F.sum("h2"), F.lit(0)).cast("decimal(38,0)").alias("s2"),
    )
    schema_text = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    return agg.select(
        F.md5(F.concat_ws("|", F.lit(schema_text), F.col("n_rows").cast("string"), F.col("s1").cast("string"), F.col("s2").cast("string"))).alias("fingerprint"),
        F.col("n_rows"),
    )
