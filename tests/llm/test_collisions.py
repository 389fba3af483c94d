import random
from collections import Counter

import pyarrow as pa
import pytest

from clickloom.llm import collisions
from clickloom.llm.collisions import BAND_FIELDS, find_bucket_collisions
from tests.compare import rows_of


def make_skewed_entries(size):
    """Return (bucket, node) entries with a third of the nodes in one hot bucket and the rest in small buckets."""
    rng = random.Random(size)
    buckets = [-(2**63), 2**63 - 1, *[rng.getrandbits(64) - 2**63 for _ in range(size)]]
    return [(rng.choice(buckets) if node % 3 else 7, node - 50) for node in range(size)]


@pytest.mark.parametrize("size", [0, 1, 4, 3000])
def test_returns_exactly_the_colliding_entries(spark, size):
    entries = make_skewed_entries(size)
    bucket_sizes = Counter(bucket for bucket, _ in entries)
    collisions_df = find_bucket_collisions(
        spark.createDataFrame(entries, BAND_FIELDS), [iter], 10**7
    )
    assert sorted(rows_of(collisions_df)) == sorted(
        entry for entry in entries if bucket_sizes[entry[0]] > 1
    )


def test_hot_bucket_is_spread_across_partitions():
    buckets, nodes = zip(*make_skewed_entries(300_000))
    batches = pa.table({"bucket": buckets, "node": nodes}).to_batches(10_000)
    partition_sizes = Counter()
    for row in pa.Table.from_batches(
        collisions._pack_band_entries([iter], 50, iter(batches))
    ).to_pylist():
        partition_sizes[row["part"]] += len(row["entries"]) // 16
    assert partition_sizes.total() == 300_000 and max(partition_sizes.values()) < 20_000
