"""User-registered per-series models.

A plug-in is a pair of plain Python functions over pandas frames:
``fit(train) -> state`` and ``predict(state, rows) -> array``.  Register it
under the model name used in the catalog, for all series or for one; tasks of
that name run through the same grouped, failure-isolated path as the built-in
forest.  A series' own model wins over the one for all.

The catalog may name a module for a series (``custom_module_path``).  Code is never
loaded from a path in the data: register what the module stands for with
``register_module``.  It wins over the model that all series share by name.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from panelcast.models.linear import solve_min_norm
from panelcast.schemas import FEATURES, LABEL


@dataclass(frozen=True)
class ModelPlugin:
    name: str
    fit: Callable[[pd.DataFrame], object]
    predict: Callable[[object, pd.DataFrame], np.ndarray]


#: Customer, store and product code.
Series = tuple[str, str, str]
Registry = dict[tuple[str, Series | None], ModelPlugin]

_REGISTRY: Registry = {}
#: Starts the registered name of a module.
MODULE = "module:"


def register_model(
    name: str,
    fit: Callable[[pd.DataFrame], object],
    predict: Callable[[object, pd.DataFrame], np.ndarray],
    series: Series | None = None,
) -> ModelPlugin:
    plugin = ModelPlugin(name, fit, predict)
    _REGISTRY[name, series] = plugin
    return plugin


def register_module(path: str, fit: Callable[[pd.DataFrame], object], predict: Callable[[object, pd.DataFrame], np.ndarray]) -> ModelPlugin:
    """Register the model of a module path of the catalog; ``*`` stands for every path without its own."""
    return register_model(MODULE + path, fit, predict)


def registered_models() -> Registry:
    return dict(_REGISTRY)


def find_model(registry: Registry, name: str, series: Series, module: str | None = None) -> ModelPlugin:
    """The series' own model, registered under ``name`` or for its module, or else the one of that name for all series."""
    plugin = registry.get((name, series))
    if plugin is None and module is not None:
        plugin = registry.get((MODULE + module, None)) or registry.get((MODULE + "*", None))
    plugin = plugin or registry.get((name, None))
    if plugin is None:
        raise LookupError(f"no model registered under {name!r}")
    return plugin


def ols_fit(train: pd.DataFrame) -> dict:
    X = train[FEATURES].to_numpy(dtype="float64")
    y = train[LABEL].to_numpy(dtype="float64")
    xm, ym = X.mean(axis=0), y.mean()
    b = solve_min_norm((X - xm).T @ (X - xm) / len(X), (X - xm).T @ (y - ym) / len(X))
    return {"intercept": float(ym - xm @ b), "coef": b}


def ols_predict(state: dict, rows: pd.DataFrame) -> np.ndarray:
    return state["intercept"] + rows[FEATURES].to_numpy(dtype="float64") @ state["coef"]


def mean_fit(train: pd.DataFrame) -> dict:
    return {"mean": float(train[LABEL].astype("float64").mean())}


def mean_predict(state: dict, rows: pd.DataFrame) -> np.ndarray:
    return np.full(len(rows), state["mean"])


# Per-series overrides shipped with the library: a plain least-squares fit
# under the catalog name used for hand-tuned series, and a constant mean.
register_model("customed_linear_regression", ols_fit, ols_predict)
register_model("custom_mean", mean_fit, mean_predict)


def serialize_state(state: object) -> bytes:
    return pickle.dumps(state, protocol=4)
