"""Exact top-k search by inner product in an M-tree.

One more coordinate gives all vectors the same length, so that the largest
inner product belongs to the smallest distance.  Metric pages hold vectors near
a pivot, with a covering radius and each vector's distance to the pivot.  A
query reads the nearest page first; from then on the triangle inequality rules
out whole pages by their radii, and vectors in the others by their stored
distances, before any inner product is computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm.common import read_table, saved

PAGE = "number int, pivot array<double>, radius double, ids array<long>, vectors array<double>, away array<double>"
HITS = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})


def whole_numbers(vector: Column | str, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null for a vector that is null or empty or has a component that is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing last components count as 0."""
    lengths = rows.value_lengths().to_numpy()
    found = np.zeros((len(rows), width))
    found[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy()
    return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the coordinate that gives each the squared length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors * vectors).sum(1), 0))])


def build_pages(vectors: DataFrame, width: int, longest: float, page_size: int = 1_000, most_pivots: int = 1_024) -> tuple[DataFrame, np.ndarray]:
    """Metric pages of about ``page_size`` vectors and their pivots.

    A page is one row (number, pivot, radius, ids, vectors, away); the number
    is its pivot's row in the second result.

    ``vectors`` has (vec_id, vector).  Pivots are vectors chosen by hash, as
    many as there are pages, and at most ``most_pivots``; every vector joins
    its nearest pivot.  A pivot's vectors are dealt over as many pages as they
    fill, so no page grows with the table.
    """
    spark, total = vectors.sparkSession, vectors.count()
    pivots = vectors.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(min(most_pivots, total // page_size + 1)).select("vector").toArrow()
    shared = spark.sparkContext.broadcast(_on_sphere(_matrix(pivots["vector"].combine_chunks(), width), longest))

    @F.arrow_udf("int")
    def nearest(column: pa.Array) -> pa.Array:
        parts = np.array_split(_matrix(column, width), len(column) // 2_000 + 1)
        return pa.array(np.concatenate([_distances(_on_sphere(part, longest), shared.value).argmin(1) for part in parts]), pa.int32())

    def page(table: pa.Table) -> pa.Table:
        own, pivot = _matrix(table["vector"].combine_chunks(), width), shared.value[table["pivot"][0].as_py()]
        away = _distances(_on_sphere(own, longest), pivot[None])[:, 0]
        order = np.argsort(away, kind="stable")
        return pa.table({"number": pa.array([table["pivot"][0].as_py()], pa.int32()), "pivot": [pivot], "radius": [away.max()], "ids": [table["vec_id"].to_numpy()[order]],
                         "vectors": [own[order].ravel()], "away": [away[order]]})

    placed = saved(vectors.select("vec_id", "vector", nearest("vector").alias("pivot")))
    sizes = placed.groupBy("pivot").agg(F.ceil(F.count("*") / page_size).alias("pages"))
    dealt = placed.join(F.broadcast(sizes), "pivot").withColumn("page", F.pmod(F.xxhash64("vec_id"), F.col("pages")))  # a row per pivot
    return saved(dealt.groupBy("pivot", "page").applyInArrow(page, PAGE)), shared.value


class _Best:
    """The k best candidates of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor.copy()
        self.query, self.vec, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def add(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        query, vec, score = np.concatenate([self.query, query]), np.concatenate([self.vec, vec]), np.concatenate([self.score, score])
        order = np.lexsort((vec, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        full = order[rank == self.k - 1]
        self.query, self.vec, self.score = query[rank < self.k], vec[kept], score[kept]
        at = query[rank == self.k - 1]
        self.floor[at] = np.maximum(self.floor[at], score[full])


def _search(queries: Broadcast, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Searches the pages of one task.

    ``queries`` has the queries' ids, their vectors with a last coordinate of 0,
    the lowest scores worth finding, the vectors' squared length on the sphere
    and, to search only there, the number of each query's nearest pivot.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points, floor, longest, nearest = queries.value
        squares, best = (points * points).sum(1), _Best(len(ids), k, floor)
        for batch in batches:
            pivots = np.stack([np.array(row) for row in batch["pivot"].to_pylist()])
            to_pivot = _distances(points, pivots)
            least = np.maximum(to_pivot - batch["radius"].to_numpy(), 0)
            for number in np.argsort(least.min(0)):  # nearest pages first
                # Distances err by rounding; scores are whole, so half a unit is a safe margin.
                reach = np.sqrt(np.maximum(squares + longest - 2 * best.floor + 1, 0))
                open_to = np.flatnonzero(least[:, number] <= reach)
                if nearest is not None:
                    open_to = open_to[nearest[open_to] == batch["number"][number].as_py()]
                if not len(open_to):
                    continue
                away = batch["away"][number].values.to_numpy()
                own = to_pivot[open_to, number]
                # Stored distances outside every query's reach need no comparison.
                begin = np.searchsorted(away, (own - reach[open_to]).min() - 1e-6)
                end = np.searchsorted(away, (own + reach[open_to]).max() + 1e-6, "right")
                vec = batch["ids"][number].values.to_numpy()[begin:end]
                if not len(vec):
                    continue
                vectors = batch["vectors"][number].values.to_numpy().reshape(len(away), -1)[begin:end]
                for part in np.array_split(open_to, len(open_to) // 500 + 1):
                    scores = points[part, :-1] @ vectors.T
                    scores[ids[part][:, None] == vec] = -np.inf
                    lowest = best.floor[part]
                    if len(vec) > k:
                        lowest = np.maximum(lowest, np.partition(scores, len(vec) - k, axis=1)[:, len(vec) - k])
                    row, column = np.nonzero((scores >= lowest[:, None]) & (scores > -np.inf))
                    best.add(part[row], vec[column], scores[row, column])
        yield pa.RecordBatch.from_arrays([pa.array(ids[best.query]), pa.array(best.vec), pa.array(best.score.astype(np.int64))], schema=HITS)

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
          block: int = 4_096) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, itself left out.

    Columns: query_id, rank from 1, vec_id, score.  Components are taken as
    floor(256 x), so scores are whole numbers, exact below 2^53; equal scores go
    to the smaller id.  With fewer than ``k`` other vectors a query has them
    all.  Vectors that are null, empty or hold a null or infinite component take
    no part; shorter ones count as ending in zeros.  Of equal vectors, only the
    ``k`` + 1 with the smallest ids can be in any answer, so only they are paged.
    Queries with equal ids count once.  They are taken in blocks.
    """
    def usable(frame: DataFrame) -> DataFrame:
        return frame.select(F.col(id_column).alias("vec_id"), whole_numbers(vector_column).alias("vector")).where("vector is not null and vec_id is not null")

    spark = vectors.sparkSession
    own = usable(queries).dropDuplicates(["vec_id"])
    equals = Window.partitionBy("vector").orderBy("vec_id")
    rows = saved(usable(vectors).distinct().withColumn("place", F.row_number().over(equals)).where(F.col("place") <= k + 1).drop("place"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, longest = rows.unionByName(own).agg(F.max(F.size("vector")), F.max(square)).first()
    hits = spark.createDataFrame([], "query_id long, vec_id long, score long")
    if width:
        pages, pivots = build_pages(rows, width, longest)
        for batch in _blocks(own, block):
            points = np.column_stack([_matrix(pa.array([row.vector for row in batch], pa.list_(pa.float64())), width), np.zeros(len(batch))])
            ids = np.array([row.vec_id for row in batch], np.int64)
            hits = hits.unionByName(_search_block(pages, pivots, ids, points, longest, k))
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(rows: DataFrame, size: int) -> Iterator[list]:
    block = []
    for row in rows.toLocalIterator():
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def _search_block(pages: DataFrame, pivots: np.ndarray, ids: np.ndarray, points: np.ndarray, longest: float, k: int) -> DataFrame:
    """The best candidates of each task's pages, after the nearest pages have set how good they must be."""
    sc, columns = pages.sparkSession.sparkContext, "query_id long, vec_id long, score long"
    nearest = np.concatenate([_distances(part, pivots).argmin(1) for part in np.array_split(points, len(points) // 500 + 1)])
    floor = np.full(len(ids), -np.inf)
    first = pages.mapInArrow(_search(sc.broadcast((ids, points, floor, longest, nearest)), k), columns)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    reached = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_id", "score").toArrow()
    order = np.argsort(ids)
    floor[order[np.searchsorted(ids, reached["query_id"].to_numpy(), sorter=order)]] = reached["score"].to_numpy()
    return pages.mapInArrow(_search(sc.broadcast((ids, points, floor, longest, None)), k), columns)


def run_nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest embeddings, by inner product, of every fiftieth: query_id, rank, vec_id, score."""
    embeddings = read_table(spark, location, "embeddings")
    return top_k(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)
