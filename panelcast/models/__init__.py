"""Model families fitted per backtest task.

Every family takes a *task frame*: one row per (task, prepared row) with
the task key, a ``split`` column (``train`` or a scoring split), the date,
the nine features and the label, all rows usable.  It returns predictions
for the non-train rows and one model row per task.

* ``mean``   – constant mean of the training label (pure aggregation).
* ``linear`` – least squares from per-task moments aggregated by Spark.
* ``forest`` – regression forest, one Arrow-batched pandas group per task.
* ``trend``  – piecewise-linear trend with weekly and yearly seasonality.
* ``plugins`` – user-registered models run the same way as the forest.
"""
