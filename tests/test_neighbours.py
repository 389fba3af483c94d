"""Test approximate nearest-neighbour search against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from clickloom.models import neighbours
from clickloom.models.neighbours import NeighbourSearch, nearest_neighbours
from tests.compare import rows_of, collect_stage_metrics


def compute_recall(rows, vectors, k=10):
    """Return recall@k against brute-force search, asserting that ranks, ordering and cosine similarities are valid."""
    unit_vectors = {
        token: np.array(vector, float) / np.linalg.norm(vector)
        for token, vector in vectors
        if any(vector)
    }
    matrix = np.array([*unit_vectors.values()])
    k = min(k, len(unit_vectors) - 1)
    by_token = defaultdict(list)
    n_hits = 0
    for token, *entry in sorted(rows):
        by_token[token].append(entry)
    assert by_token.keys() == (unit_vectors.keys() if k else set())
    for token, entries in by_token.items():
        ranks, neighbour_tokens, cosines = zip(*entries)
        assert (
            ranks == tuple(range(1, k + 1))
            and len(set(neighbour_tokens) - {token}) == k
        )
        assert entries == sorted(entries, key=lambda entry: (-entry[2], entry[1]))
        np.testing.assert_allclose(
            cosines,
            [unit_vectors[token] @ unit_vectors[t] for t in neighbour_tokens],
            atol=1e-5,
        )
        n_hits += sum(
            np.array(cosines) > np.sort(matrix @ unit_vectors[token])[-k - 1] - 1e-5
        )
    return n_hits / len(rows) if rows else 1


@pytest.mark.parametrize(
    "spread, most_probes", [(0.3, 6), (100, 40)], ids=["clustered", "shapeless"]
)
def test_reaches_target_recall_within_probe_limit(
    spark, monkeypatch, spread, most_probes
):
    monkeypatch.setattr(neighbours, "FILED_PER_TASK", 64)
    monkeypatch.setattr(neighbours, "SEEKERS_PER_TASK", 500)
    probes = []
    search = neighbours._InvertedFileIndex.search
    monkeypatch.setattr(
        neighbours._InvertedFileIndex,
        "search",
        lambda *args: probes.append(args[2]) or search(*args),
    )
    rng = np.random.default_rng(1)
    points = rng.normal(size=(25, 16))[
        rng.integers(0, 25, 2_000)
    ] + spread * rng.normal(size=(2_000, 16))
    # Skew the data: a third of all items share the same vector.
    points = np.vstack([points, np.ones((1_000, 16)), np.zeros((1, 16))]).astype(
        np.float32
    )
    vectors = [(f"item_{i}", point) for i, point in enumerate(points.tolist())]
    items = spark.createDataFrame(vectors, "token string, vector array<float>")
    assert (
        compute_recall(
            rows_of(nearest_neighbours(items, NeighbourSearch(cell_size=75))), vectors
        )
        >= 0.93
    )
    assert probes[-1] <= most_probes


def test_centroids_match_kmeans_without_collecting_pairwise_distances(spark):
    vector_expr = (
        "transform(sequence(1, 8), place -> float(hash(id, place) / 4e9)) AS unit"
    )
    sample_df = spark.range(2_000).selectExpr("string(id) AS token", vector_expr)
    results = []
    stages = collect_stage_metrics(
        spark, lambda: results.append(neighbours._fit_centroids(sample_df, 600, seed=1))
    )
    assert (
        len(results[0]) == 600
        and sum(stage.resultSize() for stage in stages) < 600 * 600 * 8
    )

    sorted_df = sample_df.repartition(
        neighbours.SAMPLE_SHARDS, "token"
    ).sortWithinPartitions("token")
    kmeans = KMeans(k=20, initMode="random", maxIter=10, seed=1)
    expected = kmeans.fit(
        sorted_df.select(array_to_vector("unit").alias("features"))
    ).clusterCenters()
    np.testing.assert_allclose(
        neighbours._fit_centroids(sample_df, 20, seed=1), expected, atol=1e-6
    )
