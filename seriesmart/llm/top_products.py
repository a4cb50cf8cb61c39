"""Exact search for the largest inner products, with vectors grouped by length.

Vectors fall into buckets of similar length, cut into blocks of bounded size. A first pass
over the longest vectors gives each query a score that its results must reach. Divided by
the query's length and a bucket's largest length, that is the bucket's local cosine
threshold: above 1 the bucket is left out before anything is sent; a high threshold prunes
by the query's largest coordinates, a low one by vector length. What remains is verified by
exact products of whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.tables import stored

#: Vectors in a block, queries in a group and vectors in the first pass.
BLOCK = 8192
QUERY_GROUP = 4096
FIRST_PASS = 2048
#: Lengths in one bucket differ by at most this factor.
BUCKET_RATIO = 1.1
#: From this local cosine threshold on, coordinates prune more than length does.
COORDINATE_FROM = 0.8


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers, shorter vectors padded with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products: as doubles while those hold every sum, else as unbounded integers
    held to the range of 64 bits."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    if most < 2**53:
        return queries.astype(np.float64) @ vectors.T.astype(np.float64)
    return np.clip(queries.astype(object) @ vectors.T.astype(object), -(2**63), 2**63 - 1)


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number and up to k (ids, scores) of the block that may be among its
    best: scores of at least `least`, ties to smaller ids, its own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    own = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        local = np.where((own > 0) & (least > 0), least / (own * length.max()), 0) - 1e-9
        unit = np.where(length[:, None] > 0, vectors / length[:, None], 0)
    by_coordinate = local >= COORDINATE_FROM
    for part in np.array_split(np.flatnonzero(~by_coordinate), 1 + (~by_coordinate).sum() // 512):
        if not len(part):
            continue
        # Length pruning: no shorter vector can reach the least score of any query of this part.
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.where((own[part] > 0) & (least[part] > 0), least[part] / own[part], 0).min() - 1e-6
        near = np.flatnonzero(length >= shortest)
        scores = _products(queries[part], vectors[near])
        for q, row in zip(part, scores, strict=True):
            yield q, *_first(row, ids[near], query_ids[q], least[q], k)
    for q in np.flatnonzero(by_coordinate):
        # A vector at a cosine of at least t differs little in each coordinate of the query.
        q_unit, t = queries[q] / own[q], min(1.0, local[q])
        near = np.ones(len(ids), bool)
        for f in np.argsort(-np.abs(q_unit))[:3]:
            room = np.sqrt(max(0.0, (1 - t * t) * (1 - q_unit[f] ** 2))) + 1e-6
            low = q_unit[f] * t - room if q_unit[f] >= 0 else -1.0
            high = q_unit[f] * t + room if q_unit[f] < 0 else 1.0
            near &= (unit[:, f] >= low) & (unit[:, f] <= high)
        near = np.flatnonzero(near)
        yield q, *_first(_products(queries[q:q + 1], vectors[near])[0], ids[near], query_ids[q], least[q], k)


def _first(scores: np.ndarray, ids: np.ndarray, own: int, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    valid = np.flatnonzero((scores >= least) & (ids != own))
    if len(valid) > k:
        found = scores[valid]
        valid = valid[found >= np.partition(found, len(found) - k)[len(found) - k]]
        valid = valid[np.argsort(-scores[valid], kind="stable")[:k]]
    return ids[valid], scores[valid]


def _least_scores(ids: np.ndarray, vectors: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to each query the k-th best score among the vectors of the first pass."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = max(vectors.shape[1], int(max(batch.column(1).value_lengths().to_pylist(), default=0)))
            own = _matrix(batch.column(1), width)
            numbers = batch.column(0).to_numpy(zero_copy_only=False)
            first = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
            least = np.full(len(own), -np.inf)
            if len(ids):
                for q, _, scores in best_of_block(numbers, own, least.copy(), ids, first, k):
                    if len(scores) == k:
                        least[q] = float(min(scores))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], [*batch.schema.names, "least"])

    return rows


def _block_results(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def results(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            width = max(max(t.column("v").combine_chunks().value_lengths().to_pylist()) for t in (queries, vectors))
            query_ids = queries.column("id").to_numpy()
            for q, ids, scores in best_of_block(
                query_ids, _matrix(queries.column("v"), width), queries.column("least").to_numpy(),
                vectors.column("id").to_numpy(), _matrix(vectors.column("v"), width), k,
            ):
                out["query_id"] += [int(query_ids[q])] * len(ids)
                out["vec_id"] += ids.tolist()
                out["score"] += [int(s) for s in scores]
        return pa.table(out, pa.schema([(n, pa.int64()) for n in out]))

    return results


def top_products(
    vectors: DataFrame, is_query: Column, k: int, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """(query_id, rank from 1, vec_id, score): each query's k largest inner products of
    floor(scale * x) over all other rows, ties to smaller ids.

    Defined results for odd input: rows whose id or vector is null, or whose vector holds a null
    or a non-finite number, take no part; shorter vectors count as padded with zeros; rows that
    share an id count as the same vector for leaving a query out, and each can be a result; an
    empty table gives no rows.
    """
    value = F.col(embedding)
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    rows = stored(
        vectors.where(F.col(vec_id).isNotNull() & value.isNotNull() & finite)
        .select(F.col(vec_id).cast("long").alias("id"), whole.alias("v"), is_query.alias("q"))
        .withColumn("length", length)
        .withColumn("bucket", F.floor(F.log(F.greatest("length", F.lit(1.0))) / float(np.log(BUCKET_RATIO)))),
        "product-vectors",
    )
    # The longest vectors give the largest products; FIRST_PASS of them bound the broadcast.
    first = rows.orderBy(F.desc("length"), "id").limit(FIRST_PASS).select("id", "v").toArrow()
    width = max(first.column("v").combine_chunks().value_lengths().to_pylist(), default=0) if first.num_rows else 0
    queries = rows.where(F.coalesce("q", F.lit(False))).select("id", "v", "length")
    queries = stored(
        queries.mapInArrow(
            _least_scores(first.column("id").to_numpy(), _matrix(first.column("v"), width), k),
            "id long, v array<long>, length double, least double"),
        "product-queries",
    )
    groups = max(1, -(-queries.count() // QUERY_GROUP))
    queries = queries.withColumn("g", F.pmod(F.xxhash64("id"), F.lit(groups)))

    buckets = rows.groupBy("bucket").agg(
        F.max("length").alias("longest"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    # Buckets grow with the logarithm of length, so there are a few hundred at most. A query goes
    # only to those that can hold a good enough product, as one row per block.
    known = F.array(*(F.struct(F.lit(b).alias("bucket"), F.lit(x).alias("longest"), F.lit(n).alias("blocks"))
                      for b, x, n in buckets.collect())).cast("array<struct<bucket:bigint,longest:double,blocks:bigint>>")
    reach = F.filter(known, lambda b: F.col("least") <= F.col("length") * b["longest"] * (1 + 1e-9))
    places = F.flatten(F.transform(reach, lambda b: F.transform(
        F.sequence(F.lit(0).cast("long"), b["blocks"] - 1), lambda n: F.struct(b["bucket"], n.alias("block")))))
    sent = queries.select("id", "v", "least", "g", F.explode(places).alias("to")).select("id", "v", "least", "g", "to.*")
    blocked = rows.join(buckets.select("bucket", "blocks"), "bucket").select(
        "id", "v", "bucket", F.pmod(F.xxhash64(F.lit(1), "id"), F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("g"))
    sent = sent.toDF("id", "v", "least", "to_g", "to_bucket", "to_block")
    found = sent.groupBy("to_g", "to_bucket", "to_block").cogroup(blocked.groupBy("g", "bucket", "block")).applyInArrow(
        _block_results(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
