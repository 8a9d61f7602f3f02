"""panelcast: daily demand-forecasting pipelines on Spark.

The library turns promotion, sales, price and order tables into a daily
panel of series keyed by (customer_id, store_id, sku), backtests several
model families over every series and validation window in parallel, picks
each series' best run and promotes it into a model registry kept as an
ordinary table.

Subpackages:

* ``sources``   – table readers with declared schemas, tenant filters, file sinks.
* ``functions`` – column expressions (calendar parts, epoch parsing, metrics).
* ``operators`` – DataFrame-in, DataFrame-out building blocks.
* ``models``    – per-task model fits run as grouped Spark jobs.
* ``plans``     – end-to-end jobs that read a folder of tables.
* ``streaming`` – Structured Streaming versions of the order-line jobs.
"""

__version__ = "0.1.0"
