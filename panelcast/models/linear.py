"""Least squares with intercept per task, from moments aggregated by Spark.

Each task's training rows are reduced to means, covariances of the nine
features and their covariances with the label (``covar_pop``, combined
map-side), so no task's rows ever sit in one place and a hot series costs
no more than its share of one scan.  A small Arrow batch job then solves
every task's 9 x 9 system; where several solutions fit (constant or
collinear features) it takes the one of least norm after centring, which
is what a pseudo-inverse of the centred design gives.  Predictions are a
dot product evaluated as a JVM expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.schemas import FEATURES, LABEL
from panelcast.session import ship_package

# Eigenvalues of the correlation matrix below this fraction of the largest are
# treated as zero (the directions of constant or collinear features).
RELATIVE_TOLERANCE = 1e-12


def moments(train: DataFrame, key: Sequence[str], features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    feats = list(features)
    aggs = [F.count(F.lit(1)).alias("n_train"), F.avg(label).alias("my")]
    aggs += [F.avg(f).alias(f"mx{i}") for i, f in enumerate(feats)]
    for i in range(len(feats)):
        for j in range(i, len(feats)):
            aggs.append(F.covar_pop(F.col(feats[i]).cast("double"), F.col(feats[j]).cast("double")).alias(f"c{i}_{j}"))
        aggs.append(F.covar_pop(F.col(feats[i]).cast("double"), F.col(label)).alias(f"cy{i}"))
    return train.groupBy(*key).agg(*aggs)


def solve_min_norm(C: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The shortest solution of ``C b = c`` for a covariance matrix ``C``.

    Which directions carry information is judged on unit-variance features, so
    a feature with a large scale does not hide the others.
    """
    scale = np.sqrt(np.diag(C))
    varies = scale > 0
    b = np.zeros(len(c))
    if not varies.any():
        return b
    scale = scale[varies]
    w, V = np.linalg.eigh(C[np.ix_(varies, varies)] / np.outer(scale, scale))
    keep = w > w.max() * RELATIVE_TOLERANCE
    solution = V[:, keep] @ ((V[:, keep].T @ (c[varies] / scale)) / w[keep]) / scale
    if not keep.all():
        free, _ = np.linalg.qr(V[:, ~keep] / scale[:, None])
        solution = solution - free @ (free.T @ solution)
    b[varies] = solution
    return b


def coefficients(mom: DataFrame, key: Sequence[str], n_features: int = len(FEATURES)) -> DataFrame:
    """One row per task: ``intercept``, ``coefficients`` (array) and ``n_train``."""
    key = list(key)
    key_fields = [f for f in mom.schema.fields if f.name in key]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("n_train", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        ]
    )
    p = n_features

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            intercepts, coefs = [], []
            for r in pdf.itertuples(index=False):
                d = r._asdict()
                C = np.zeros((p, p))
                for i in range(p):
                    for j in range(i, p):
                        v = d[f"c{i}_{j}"]
                        v = 0.0 if v is None or np.isnan(v) else v
                        C[i, j] = C[j, i] = v
                cy = np.array([0.0 if d[f"cy{i}"] is None or np.isnan(d[f"cy{i}"]) else d[f"cy{i}"] for i in range(p)])
                b = solve_min_norm(C, cy)
                mx = np.array([d[f"mx{i}"] for i in range(p)], dtype="float64")
                intercepts.append(float(d["my"] - mx @ b))
                coefs.append(b.tolist())
            out = pdf[key + ["n_train"]].copy()
            out["intercept"] = intercepts
            out["coefficients"] = coefs
            yield out

    ship_package()
    return mom.mapInPandas(solve, schema)


def predict_expr(features: Sequence[str] = FEATURES) -> F.Column:
    expr = F.col("intercept")
    for i, f in enumerate(features):
        expr = expr + F.col("coefficients")[i] * F.col(f).cast("double")
    return expr


def fit_predict(rows: DataFrame, key: Sequence[str], materialize=None) -> tuple[DataFrame, DataFrame]:
    """Fit on ``split == 'train'`` rows, predict the other rows; returns (predictions, models).

    ``materialize`` (for example a checkpoint) is applied to the small
    coefficient table, which both outputs read.
    """
    key = list(key)
    coefs = coefficients(moments(rows.where(F.col("split") == "train"), key), key)
    if materialize is not None:
        coefs = materialize(coefs)
    scored = rows.where(F.col("split") != "train").join(coefs, key, "inner")
    preds = scored.select(*key, "forecast_dt", F.col(LABEL).alias("y"), predict_expr().alias("yhat"))
    return preds, coefs
