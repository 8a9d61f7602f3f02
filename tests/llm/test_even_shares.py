"""Shards and source mixtures come as near to their shares as the sizes of documents allow."""

import pytest
from pyspark.sql import functions as F

from panelcast.llm import mixing, sharding


def least_capacity(sizes: list[int], shards: int) -> int:
    """The smallest possible largest sum of ``shards`` contiguous runs, by trying every cut."""
    best = [sum(sizes[:n]) for n in range(len(sizes) + 1)]
    for _ in range(shards - 1):
        best = [min(max(best[cut], sum(sizes[cut:n])) for cut in range(n + 1)) for n in range(len(sizes) + 1)]
    return best[-1]


@pytest.mark.parametrize("shards", [2, 5, 9])
def test_no_shard_is_larger_than_it_must_be(spark, shards):
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.repeat(F.concat("id", F.lit(" ")), (F.col("id") * 7919 % 61 + 1).cast("int")).alias("text"))
    unit = F.pmod(F.xxhash64("text"), F.lit(sharding.UNITS))
    sizes = [r.size for r in docs.groupBy(unit.alias("unit")).agg(F.sum(F.octet_length("text") + 16).alias("size")).orderBy("unit").collect()]
    assert max(sizes) * shards < sum(sizes)  # no unit needs a shard of its own
    found = [r.size for r in sharding.balanced_shards(docs, shards).groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(found) == shards and max(found) == least_capacity(sizes, shards)


@pytest.mark.parametrize("group_rows", [10, mixing.GROUP_ROWS])
def test_sources_miss_their_target_by_less_than_a_long_document(spark, sf001, group_rows, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    rows = mixing.copies_to_take(spark.read.parquet(f"{sf001}/documents.parquet")).collect()
    sources: dict[tuple, list] = {}
    for r in rows:
        sources.setdefault((r.source_size, r.target), []).append(r)
        rate = r.target / r.source_size if r.source_size else 0
        assert int(rate + 1e-9) <= r.copies <= min(int(rate) + 1, 3)
    for (_, target), docs in sources.items():
        if group_rows > 10:
            assert abs(sum(r.copies * r.size for r in docs) - target) <= max(r.size for r in docs)
    assert abs(sum(r.copies * r.size for r in rows) / sum(r.size for r in rows) - 1) < (0.2 if group_rows == 10 else 0.05)
