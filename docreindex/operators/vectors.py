"""Similarity search and clustering over stored résumé vectors.

Both searches deal the vectors once into a few shares and compare every share with
every share, each pair in a task of its own.  A task reads its two shares where they
were dealt, so no copies are written, however large the table or however many cells
a search takes.  Only each query's best ``k`` of the other share leave the task.  A share
is packed into blocks, and a task holds two blocks at a time.

Between two blocks the search follows the inverted-file idea: vectors belong to
cells (MLlib k-means), and a query is compared with the members of the cells it
searches by one matrix product each.

Approximate search takes each query's ``probes`` nearest cells.  Exact search
takes them too, then also every other cell that could still hold a closer
vector: by the triangle inequality on angles no member of a cell is more
similar to the query than ``cos(max(0, angle(query, centroid) - radius))``,
where the radius is the largest angle between the cell's members and its
centroid.  Cells whose bound falls below the query's current ``k``-th
similarity are skipped, which keeps the result exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTOR_SIZE = 64
NEIGHBOURS = "id long, rank int, neighbor_id long, similarity double"
CANDIDATES = "id long, neighbor_id long, similarity double"
#: most vectors of a block
BLOCK_ROWS = 1 << 16
#: most vectors of a share, which a task buffers; there are eight shares until they exceed it
SHARE_ROWS = 1 << 20
#: vectors for each k-means cell, about
CELL_ROWS = 4096
_STEP = 4096


def usable_vector(vector: Column, size: int = VECTOR_SIZE) -> Column:
    """``size`` non-null finite numbers, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) == size) & ~bad & F.exists(vector, lambda x: x != 0)


def stored_vectors(index: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """``(id, vector)`` of stored documents with a usable vector."""
    vec = F.col("body.resumeVector")
    return index.filter(usable_vector(vec, size)).select("id", vec.alias("vector"))


def _matrix(series: pd.Series) -> np.ndarray:
    return _unit_length(np.stack(series.to_numpy()) if len(series) else np.zeros((0, 0)))


def _unit_length(m: np.ndarray) -> np.ndarray:
    m = m.astype(np.float64)
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return m / np.where(norms == 0, 1.0, norms)


def _unit_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and unit-length vectors."""
    ids = batch.column("id").to_numpy()
    return ids, _unit_length(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1))


def _candidates(sims: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of ``sims`` that may be among their row's ``k`` best, all of which reach its ``floor``.

    Where many do, only each row's ``k`` largest, among equal ones the first.
    """
    chosen = sims >= floor[:, None]
    if sims.shape[1] > k and np.count_nonzero(chosen) > 2 * k * len(sims):
        kth = -np.partition(-sims, k - 1, axis=1)[:, k - 1:k]
        above, tied = sims > kth, sims == kth
        chosen &= above | (tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    return np.divmod(np.flatnonzero(chosen), sims.shape[1])


class _Best:
    """The ``k`` most similar others of every query so far, best first, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.similarity, self.ids = np.full((queries, k), -np.inf), np.zeros((queries, k), np.int64)

    def add(self, queries: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
        """Compare ``queries`` (row numbers) with the rows ``ids`` (ascending), whose similarities are ``sims``."""
        k = self.ids.shape[1]
        rows, columns = _candidates(sims, k, self.similarity[queries, -1])
        touched, group = np.unique(rows, return_inverse=True)
        changed = queries[touched]
        group = np.concatenate([np.repeat(np.arange(len(touched)), k), group])
        similarity = np.concatenate([self.similarity[changed].ravel(), sims[rows, columns]])
        near = np.concatenate([self.ids[changed].ravel(), ids[columns]])
        order = np.lexsort((near, -similarity, group))
        first = np.searchsorted(group[order], np.arange(len(touched)))
        kept = order[first[:, None] + np.arange(k)]
        self.similarity[changed], self.ids[changed] = similarity[kept], near[kept]

    def candidates(self, asking: np.ndarray) -> pa.RecordBatch:
        rows, ranks = np.nonzero(np.isfinite(self.similarity))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (asking[rows], self.ids[rows, ranks],
                                                                 self.similarity[rows, ranks])],
                                          ["id", "neighbor_id", "similarity"])


def _search_block(best: _Best, queries: tuple[np.ndarray, np.ndarray], data: tuple[np.ndarray, np.ndarray],
                  centroids: np.ndarray, probes: int, exact: bool) -> None:
    """Add to ``best`` what each query finds in ``data``, itself excluded; both are ``(ids, unit vectors)``."""
    ids, members = data
    home, home_cos = _home_cells(members, centroids)
    order = np.lexsort((ids, home))
    ids, members, home, home_cos = ids[order], members[order], home[order], home_cos[order]
    cells, first = np.unique(home, return_index=True)
    radius = np.arccos(np.clip(np.minimum.reduceat(home_cos, first), -1.0, 1.0))
    parts = [(c, lo, min(lo + _STEP, end)) for c, (start, end) in enumerate(zip(first, [*first[1:], len(ids)]))
             for lo in range(start, end, _STEP)]
    meets_itself = np.isin(queries[0], ids).any()
    for at in range(0, len(queries[0]), _STEP):
        asking, unit = (q[at:at + _STEP] for q in queries)
        cos = unit @ centroids.T
        probed = cos[:, cells] >= -np.partition(-cos, probes - 1, axis=1)[:, probes - 1:probes]
        # the highest similarity that a cell may hold for each query; NaN where it isn't searched
        reaches = [np.where(probed, np.inf, np.nan)]
        if exact:
            angles = np.arccos(np.clip(cos[:, cells], -1.0, 1.0))
            reaches.append(np.where(probed, np.nan, np.cos(np.maximum(0.0, angles - radius)) + 1e-9))
        for reach in reaches:
            for cell, lo, hi in parts:
                rows = np.flatnonzero(reach[:, cell] >= best.similarity[at:at + _STEP, -1])
                if len(rows):
                    sims = unit[rows] @ members[lo:hi].T
                    if meets_itself:
                        sims[asking[rows, None] == ids[lo:hi]] = -np.inf
                    best.add(at + rows, ids[lo:hi], sims)


def _rank(candidates: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    # dealt by id, so that neither step below moves the candidates again
    distinct = candidates.repartition("id").dropDuplicates(["id", "neighbor_id"])
    return distinct.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "id", "rank", *candidates.columns[1:])


def cluster_vectors(vectors: DataFrame, cells: int, seed: int = 7, max_iter: int = 20,
                    init_mode: str = "k-means||"):
    """Fit k-means cells on unit-length vectors; returns the fitted model."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    unit = vectors.select("id", array_to_vector(_unit(F.col("vector").cast("array<double>"))).alias("features"))
    return KMeans(k=cells, seed=seed, maxIter=max_iter, initMode=init_mode, featuresCol="features").fit(unit)


def _unit(vector: Column) -> Column:
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    # bound by an outer lambda, so that the norm is computed once and not for every element
    return F.transform(F.array(norm), lambda size: F.transform(vector, lambda x: x / size))[0]


def _unit_centroids(model) -> np.ndarray:
    return np.array([c / (np.linalg.norm(c) or 1.0) for c in model.clusterCenters()])


def _home_cells(unit: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every vector's nearest cell and the cosine to its centroid."""
    homes, cosines = [np.zeros(0, np.int64)], [np.zeros(0)]
    for at in range(0, len(unit), _STEP):
        cos = unit[at:at + _STEP] @ centroids.T
        homes.append(cos.argmax(axis=1))
        cosines.append(cos.max(axis=1))
    return np.concatenate(homes), np.concatenate(cosines)


def _routing_cells(vectors: DataFrame, n: int, cells: int | None, seed: int) -> np.ndarray:
    """Centroids of at least 16 cells, about one for each ``CELL_ROWS`` vectors."""
    cells = min(cells or max(16, math.ceil(n / CELL_ROWS)), n)
    # cells only route the search, so a rough partition is enough
    return _unit_centroids(cluster_vectors(vectors, cells, seed, max_iter=8, init_mode="random"))


def _probes_for(vectors: DataFrame, centroids: np.ndarray, k: int, recall: float, sample_rows: int) -> int:
    """How many nearest cells hold ``recall`` of the true neighbours, measured on sampled queries against all vectors."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()
    asking, unit = sample["id"].to_numpy(), _matrix(sample["vector"])
    cos = unit @ centroids.T

    def nearest(batches):
        for batch in batches:
            ids, members = _unit_rows(batch)
            home, _ = _home_cells(members, centroids)
            sims = unit @ members.T
            sims[asking[:, None] == ids] = -np.inf
            rows, columns = _candidates(sims, k, np.full(len(asking), -2.0))
            needed = (cos[rows] >= cos[rows, home[columns]][:, None]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (asking[rows], ids[columns], sims[rows, columns], needed)],
                                             ["id", "neighbor_id", "similarity", "needed"])

    needed = _rank(vectors.mapInArrow(nearest, f"{CANDIDATES}, needed long"), k).select("needed").toPandas()["needed"]
    return int(np.quantile(needed, recall, method="higher")) if len(needed) else len(centroids)


def dealt_blocks(vectors: DataFrame, n: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal ``n`` vectors evenly into at most eight shares (more beyond eight million), packed into blocks.

    Each share is a partition, each block a row: the ids and the vectors as the bytes of 64-bit numbers
    and of the vectors' own number type.
    """
    shares = max(min(8, math.ceil(n / 1024)), math.ceil(n / SHARE_ROWS))

    def pack(batches):
        waiting, rows = [], 0
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                piece = batch.slice(at, block_rows)
                if rows + len(piece) > block_rows:
                    yield _packed(waiting)
                    waiting, rows = [], 0
                waiting.append(piece)
                rows += len(piece)
        if rows:
            yield _packed(waiting)

    return vectors.select(F.col("id").cast("long"), "vector").repartition(shares).mapInArrow(pack, "ids binary, vectors binary")


def _packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    ids = b"".join(b.column("id").to_numpy().tobytes() for b in batches)
    numbers = b"".join(b.column("vector").flatten().to_numpy(zero_copy_only=False).tobytes() for b in batches)
    return pa.RecordBatch.from_arrays([pa.array([ids], pa.binary()), pa.array([numbers], pa.binary())], ["ids", "vectors"])


def paired_blocks(vectors: DataFrame, n: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every block beside every block, ``(ids, vectors, other_ids, other_vectors)``; each two shares meet in one task."""
    blocks = dealt_blocks(vectors, n, block_rows)
    others = blocks.select(F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors"))
    # the hint keeps small tables from being broadcast, which would leave fewer tasks
    return blocks.hint("shuffle_replicate_nl").crossJoin(others)


def _search(vectors: DataFrame, n: int, centroids: np.ndarray, k: int, probes: int, block_rows: int, exact: bool) -> DataFrame:
    probes = min(probes, len(centroids))
    single = dict(vectors.dtypes)["vector"] == "array<float>"
    number = np.float32 if single else np.float64
    vectors = vectors.select("id", F.col("vector").cast("array<float>" if single else "array<double>").alias("vector"))

    def block(ids: pa.Scalar, numbers: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(ids.as_buffer(), np.int64)
        return ids, _unit_length(np.frombuffer(numbers.as_buffer(), number).reshape(len(ids), -1))

    def compare(batches):
        asking = queries = best = None
        for batch in batches:
            for ids, numbers, *other in zip(*batch.columns):
                # all blocks of the other share follow one another beside the same queries
                if asking is None or asking != ids:
                    if best:
                        yield best.candidates(queries[0])
                    asking, queries = ids, block(ids, numbers)
                    best = _Best(len(queries[0]), k)
                _search_block(best, queries, block(*other), centroids, probes, exact)
        if best:
            yield best.candidates(queries[0])

    return _rank(paired_blocks(vectors, n, block_rows).mapInArrow(compare, CANDIDATES), k)


def approx_neighbors(vectors: DataFrame, k: int = 5, cells: int | None = None, probes: int | None = None,
                     block_rows: int = BLOCK_ROWS, seed: int = 7, recall: float = 0.95, sample_rows: int = 256) -> DataFrame:
    """About each vector's ``k`` most similar others, searching only its nearest cells.

    Similarities are exact cosines of the listed pairs.  The number of cells grows
    with the data (at least 16, about one for each ``CELL_ROWS`` vectors).  How many of
    them a query searches is measured, unless ``probes`` is given: enough for
    ``recall`` of the true neighbours of ``sample_rows`` queries.  The less clustered the
    vectors are, the more cells that takes.
    """
    n = vectors.count()
    if n < 2:
        return vectors.sparkSession.createDataFrame([], NEIGHBOURS)
    centroids = _routing_cells(vectors, n, cells, seed)
    probes = probes or _probes_for(vectors, centroids, k, recall, sample_rows)
    return _search(vectors, n, centroids, k, probes, block_rows, exact=False)


def exact_neighbors(vectors: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS, cells: int | None = None,
                    probes: int = 4, seed: int = 7) -> DataFrame:
    """Each vector's ``k`` most cosine-similar other vectors, ties to the smaller id.

    Searches the nearest cells first, then only the cells whose bound can still
    beat each query's ``k``-th similarity; the result equals a comparison of all pairs.
    """
    n = vectors.count()
    if n < 2:
        return vectors.sparkSession.createDataFrame([], NEIGHBOURS)
    return _search(vectors, n, _routing_cells(vectors, n, cells, seed), k, probes, block_rows, exact=True)


def assign_clusters(index: DataFrame, cells: int, seed: int = 7) -> DataFrame:
    """Cluster the usable stored vectors and assign every stored document to its nearest cell.

    Documents without a usable vector get a null cluster.
    """
    vectors = stored_vectors(index)
    centroids = _unit_centroids(cluster_vectors(vectors, cells, seed))

    def assign(batches):
        for pdf in batches:
            home, _ = _home_cells(_matrix(pdf["vector"]) if len(pdf) else np.zeros((0, centroids.shape[1])), centroids)
            yield pd.DataFrame({"id": pdf["id"], "cluster": home.astype(np.int32)})

    return index.select("id").join(vectors.mapInPandas(assign, "id long, cluster int"), "id", "left")
