"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

K-means on a bounded sample partitions the space into cells. Each item is indexed in its nearest cell and probes
its few nearest cells for neighbours. The number of probes is calibrated by first running an exact search for a
sample of items, which shows which cells contain their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    sqrt,
    xxhash64,
)

from clickloom.defaults import RESERVED_TOKENS, SEED, UNKNOWN_INDEX
from clickloom.functions.arrays import scale_vector, sum_vectors
from clickloom.functions.draws import random_hash
from clickloom.operators.ranking import top_n_per_group
from clickloom.session import cached, collect_at_most, map_concurrently
from clickloom.sources.tables import empty_table
from clickloom.sources.workspace import materialize

# A task compares about this many indexed items with this many queries, so a skewed cell is split across tasks.
FILED_PER_TASK, SEEKERS_PER_TASK = 4_096, 16_384
ROWS_PER_STEP = 512
SAMPLE_SHARDS = 8
# K-means stops after this many iterations, or once no centroid moves further than this tolerance.
MAX_STEPS, SMALLEST_MOVE = 10, 1e-4
MAX_DOMAINS = 100

NEIGHBOUR_FIELDS = "token string, rank int, neighbour string, cosine double"
FOUND_FIELDS = "token string, neighbour string, cosine double, probe int"


@dataclass(frozen=True)
class NeighbourSearch:
    """Search settings: the number of ``neighbours`` to find and the target ``recall``.

    There is one cell per ``cell_size`` items, up to ``max_cells``, fitted on ``sample_per_cell`` items each. Recall
    is measured against an exact search for ``n_checked`` items.
    """

    neighbours: int = 10
    recall: float = 0.95
    cell_size: int = 1_024
    max_cells: int = 16_384
    sample_per_cell: int = 64
    n_checked: int = 500
    seed: int = SEED


def similar_items(
    token_vectors: DataFrame, config: NeighbourSearch = NeighbourSearch()
) -> DataFrame:
    """Run ``nearest_neighbours`` within each ``domain``. The unknown token is not a real item and is excluded."""
    spark = token_vectors.sparkSession
    items = token_vectors.filter(col("token") != RESERVED_TOKENS[UNKNOWN_INDEX])

    def search_domain(domain: str) -> DataFrame:
        neighbours = nearest_neighbours(items.filter(col("domain") == domain), config)
        return neighbours.select(lit(domain).alias("domain"), "*")

    domains = [
        row.domain
        for row in collect_at_most(
            items.select("domain").distinct(), MAX_DOMAINS, "domains"
        )
    ]
    empty = empty_table(spark, f"domain string, {NEIGHBOUR_FIELDS}")
    return reduce(
        DataFrame.unionByName, map_concurrently(spark, search_domain, domains), empty
    )


def nearest_neighbours(
    items: DataFrame, config: NeighbourSearch = NeighbourSearch()
) -> DataFrame:
    """Return each token's ``neighbour`` at each ``rank``, with their exact ``cosine`` similarity.

    Expects one finite ``vector`` per ``token``. Each token gets the requested number of neighbours, or all other
    tokens if there are fewer, ranked by descending cosine and then by text. Zero vectors have no direction and are
    excluded.
    """
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    unit = scale_vector(col("vector"), 1 / norm).cast("array<float>")
    units = materialize(
        items.filter(norm > 0).select("token", unit.alias("unit")), "unit-vectors"
    )
    n_items = units.count()
    k = min(config.neighbours, n_items - 1)
    if k < 1:
        return empty_table(items.sparkSession, NEIGHBOUR_FIELDS)

    def sample(df: DataFrame, salt: str, size: int) -> DataFrame:
        return df.orderBy(random_hash(salt, config.seed, "token")).limit(size)

    # Duplicate vectors are interchangeable as neighbours, so index at most k + 1 of each.
    deduped = materialize(
        top_n_per_group(units, ["unit"], ["token"], k + 1).drop("position"),
        "filed-vectors",
    )
    n_cells = min(n_items // config.cell_size, config.max_cells)
    centroids = _fit_centroids(
        sample(deduped, "cells", max(n_cells, 1) * config.sample_per_cell),
        n_cells,
        config.seed,
    )
    index = _InvertedFileIndex(deduped, centroids)
    n_probes = 1
    if len(centroids) > 1:
        exact = index.search(
            sample(units, "checked", config.n_checked), len(centroids), k
        )
        n_probes += exact.select(ceil(percentile("probe", config.recall))).first()[0]
    return index.search(units, n_probes, k).select(
        "token", "rank", "neighbour", "cosine"
    )


def _fit_centroids(sample: DataFrame, n_cells: int, seed: int) -> np.ndarray:
    """Fit k-means, using MLlib only to initialise: its iterations would each collect all centroid-pair distances."""
    if n_cells < 2:
        return np.array([sample.first().unit], np.float32)
    with cached(
        sample.repartition(SAMPLE_SHARDS, "token").sortWithinPartitions("token")
    ) as ordered:
        kmeans = KMeans(k=n_cells, initMode="random", maxIter=0, seed=seed)
        centroids = np.array(
            kmeans.fit(
                ordered.select(array_to_vector("unit").alias("features"))
            ).clusterCenters()
        )
        for _ in range(MAX_STEPS):
            previous, centroids = centroids, _update_centroids(ordered, centroids)
            if np.linalg.norm(centroids - previous, axis=1).max() <= SMALLEST_MOVE:
                break
    return centroids.astype(np.float32)


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Move each centroid to the mean of its assigned vectors, if any. Collects one row per cell to the driver."""
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("bigint")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        sq_norms = (centroids_bc.value**2).sum(axis=1)
        chunks = np.split(
            _to_matrix(vectors), range(ROWS_PER_STEP, len(vectors), ROWS_PER_STEP)
        )
        return pa.array(
            np.concatenate(
                [
                    (sq_norms - 2 * x @ centroids_bc.value.T).argmin(axis=1)
                    for x in chunks
                ]
            )
        )

    aggregates = [
        sum_vectors("unit", centroids.shape[1]).alias("sum"),
        F.count("*").alias("n"),
    ]
    cells = (
        sample.withColumn("cell", assign_cell("unit"))
        .groupBy("cell")
        .agg(*aggregates)
        .toArrow()
    )
    centroids_bc.destroy()
    updated = centroids.copy()
    updated[cells["cell"].to_numpy()] = (
        _to_matrix(cells["sum"]) / cells["n"].to_numpy()[:, None]
    )
    return updated


class _InvertedFileIndex:
    """A materialized table of unit vectors, each assigned to the ``cell`` of its nearest centroid."""

    def __init__(self, units: DataFrame, centroids: np.ndarray):
        self.centres = units.sparkSession.sparkContext.broadcast(centroids)
        self.sizes = np.zeros(len(centroids), int)
        assigned = self._with_cells(units, 1, 0).select(
            "token", "unit", col("cells")[0].alias("cell")
        )
        self.filed = materialize(assigned, "inverted-file")
        for cell, size in self.filed.groupBy("cell").count().collect():
            self.sizes[cell] = size

    def search(self, queries: DataFrame, n_probes: int, k: int) -> DataFrame:
        """Return the top ``k`` neighbours in each query's nearest cells. ``probe`` is the cell's 0-based rank."""
        routed = materialize(self._with_cells(queries, n_probes, k + 1), "seekers")
        probes = routed.select(
            "token", "unit", posexplode("cells").alias("probe", "cell")
        )
        row_counts = probes.groupBy("cell").agg(
            ceil(F.count("*") / SEEKERS_PER_TASK).alias("n_row")
        )
        column_counts = self.filed.groupBy("cell").agg(
            ceil(F.count("*") / FILED_PER_TASK).alias("n_column")
        )
        tile_counts = broadcast(
            materialize(row_counts.join(column_counts, "cell"), "cell-tiles")
        )

        def assign_tiles(df: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
            salted = df.join(tile_counts, "cell").withColumn(
                salt_col, pmod(xxhash64("token"), f"n_{salt_col}")
            )
            replicated = salted.withColumn(
                explode_col, explode(sequence(lit(0), col(f"n_{explode_col}") - 1))
            )
            return replicated.drop("n_row", "n_column")

        def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
            matches = (
                list(_top_k_in_tile(tile_queries, tile_items, k))
                if len(tile_items)
                else []
            )
            return pa.concat_tables(matches) if matches else pa.table({})

        sides = [
            assign_tiles(probes, "row", "column"),
            assign_tiles(self.filed, "column", "row"),
        ]
        query_groups, item_groups = (
            side.groupBy("cell", "row", "column") for side in sides
        )
        candidates = query_groups.cogroup(item_groups).applyInArrow(
            search_tile, FOUND_FIELDS
        )
        return top_n_per_group(
            candidates, ["token"], [desc("cosine"), "neighbour"], k, "rank"
        )

    def _with_cells(self, units: DataFrame, n_probes: int, min_items: int) -> DataFrame:
        """Add the ``n_probes`` nearest ``cells``, extended as needed to cover at least ``min_items`` items."""
        centroids_bc, sizes = self.centres, self.sizes

        @arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            centroids, cell_lists = centroids_bc.value, []
            for start in range(0, len(vectors), ROWS_PER_STEP):
                dists = (centroids**2).sum(axis=1) - 2 * _to_matrix(
                    vectors.slice(start, ROWS_PER_STEP)
                ) @ centroids.T
                order = dists.argsort(axis=1, kind="stable")
                min_probes = (sizes[order].cumsum(axis=1) < min_items).sum(axis=1) + 1
                cell_lists += [
                    cells[: max(count, n_probes)].tolist()
                    for cells, count in zip(order, min_probes)
                ]
            return pa.array(cell_lists, pa.list_(pa.int32()))

        return units.withColumn("cells", find_nearest_cells("unit"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _top_k_in_tile(queries: pa.Table, items: pa.Table, k: int) -> Iterator[pa.Table]:
    """Yield each query's best matches in a tile. Selects ``k + 1`` before dropping self-matches."""
    queries = queries.sort_by("token")
    items = items.sort_by("token")
    matrix = _to_matrix(items["unit"]).T
    n_top = min(k + 1, len(items))
    for start in range(0, len(queries), ROWS_PER_STEP):
        chunk = queries.slice(start, ROWS_PER_STEP)
        cosines = _to_matrix(chunk["unit"]) @ matrix
        rows = np.arange(len(chunk)).repeat(n_top)
        cols = cosines.argpartition(-n_top)[:, -n_top:].ravel()
        matches = {
            "neighbour": items["token"].take(cols),
            "cosine": cosines[rows, cols].clip(-1, 1).astype(float),
        }
        pairs = pa.table(
            {
                "token": chunk["token"].take(rows),
                **matches,
                "probe": chunk["probe"].take(rows),
            }
        )
        yield pairs.filter(pc.not_equal(pairs["token"], pairs["neighbour"]))
