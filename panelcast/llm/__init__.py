"""Text-corpus operators: deduplication, quality, mixing, tokenization, search.

Each module holds one operator with a general DataFrame interface and the job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
