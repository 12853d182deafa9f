"""Approximate nearest neighbours by multi-index hashing, reranked on the original vectors.

Each row is encoded once and hash-partitioned into a shard. The hash includes the id, so even a
very common vector does not cause skew. Each task builds the substring tables for one shard, probes
them with one block of queries, and emits only the top k rows per query.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracktally.llm.binary_codes import MultiIndex, Quantiser
from tracktally.llm.frames import column, deterministic_sample
from tracktally.settings import SEED
from tracktally.storage.scratch import materialize

N_BITS = 256
MAX_TRAINING_ROWS = 10_000
SHARD_ROWS = 32_768
BLOCK_QUERIES = 4096

# Takes a shard's codes and a query block's codes, and yields candidate row indices per query.
Retriever = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """The stored rows (`id`, `vector`, `code`, `shard`) and the quantiser that encoded them."""

    rows: DataFrame
    quantiser: Quantiser
    n_shards: int


def build_index(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    n_bits: int = N_BITS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    shard_rows: int = SHARD_ROWS,
    seed: int = SEED,
) -> VectorIndex:
    """Fit a quantiser on at most `max_training_rows` rows, then index all valid rows.

    A row is excluded, both here and as a query, if its id is null or its vector is null, empty,
    all zeros, contains a null or non-finite value, or does not have the most common dimension.
    Other columns are ignored, and empty input produces an empty index.
    """
    valid_df = _filter_valid_vectors(vectors, vec_id, embedding)
    dim_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    valid_df = valid_df.filter(F.size("vector") == dim)

    sample = deterministic_sample(valid_df, max_training_rows, seed).toArrow()["vector"]
    quantiser = Quantiser.fit(
        _to_matrix(sample) if n_rows else np.ones((1, 1)), n_bits, seed
    )
    n_shards = max(1, math.ceil(n_rows / shard_rows))
    encoded = _encode_vectors(valid_df, quantiser).withColumn(
        "shard", _hash_partition_id(n_shards)
    )
    return VectorIndex(materialize(encoded), quantiser, n_shards)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    rerank_share: float = 0.06,
    radius: int | None = None,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, `rank`, `vec_id`, Euclidean `score`.

    All rows within a Hamming radius of the query's code are reranked. If `radius` is None, the
    radius expands per shard until it covers `rerank_share` of the rows, and at least `40 * k` rows.

    Rows with the query's own id are excluded. Ties are broken by the smaller id. Duplicate ids in
    the index or the queries are deduplicated, keeping the minimum distance.
    """

    def retrieve(
        shard_codes: np.ndarray, query_codes: np.ndarray
    ) -> Iterator[np.ndarray]:
        tables = MultiIndex(shard_codes)
        n_candidates = max(40 * k, math.ceil(rerank_share * len(shard_codes)))
        for code in query_codes:
            yield (
                tables.nearest(code, n_candidates)
                if radius is None
                else tables.within(code, radius)
            )

    return _search(
        index, _filter_valid_vectors(queries, vec_id, embedding), k, retrieve
    )


def exact_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Compute `nearest_neighbours` by brute force, to measure `recall` on a sample of queries."""

    def retrieve(
        shard_codes: np.ndarray, query_codes: np.ndarray
    ) -> Iterator[np.ndarray]:
        return (np.arange(len(shard_codes)) for _ in query_codes)

    return _search(
        index, _filter_valid_vectors(queries, vec_id, embedding), k, retrieve
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours that were retrieved, or None if `exact` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    return (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .fillna(0)
        .agg(F.avg("hit"))
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    df = vectors.select(
        column(vec_id).cast("long").alias("id"), column(embedding).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.dropna().filter(is_finite & F.exists("vector", lambda value: value != 0))


def _encode_vectors(df: DataFrame, quantiser: Quantiser) -> DataFrame:
    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        return pa.array(
            map(np.ndarray.tobytes, quantiser.encode(_to_matrix(vectors))), pa.binary()
        )

    return df.filter(F.size("vector") == len(quantiser.centre)).withColumn(
        "code", encode("vector")
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.hash("id", "code"), F.lit(n_partitions))


def _explode_partition_ids(name: str, n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1))).alias(name)


def _search(
    index: VectorIndex, queries: DataFrame, k: int, retrieve: Retriever
) -> DataFrame:
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(block):
            results += _rerank_candidates(
                shard, block, k, retrieve(_codes(shard), _codes(block))
            )
        return pa.table(
            [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
        )

    queries = materialize(_encode_vectors(queries.distinct(), index.quantiser))
    n_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    blocks = queries.select(
        "*",
        _explode_partition_ids("shard", index.n_shards),
        _hash_partition_id(n_blocks).alias("block"),
    )
    shards = index.rows.select("*", _explode_partition_ids("block", n_blocks))
    cogrouped = shards.groupBy("shard", "block").cogroup(
        blocks.groupBy("shard", "block")
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    min_scores = shard_results.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return min_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _rerank_candidates(
    shard: pa.Table, block: pa.Table, k: int, candidates: Iterator[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    for query_id, query, indices in zip(
        block["id"].to_numpy(), _to_matrix(block["vector"]), candidates
    ):
        indices = indices[ids[indices] != query_id]
        scores = np.sqrt(np.square(vectors[indices] - query).sum(axis=1))
        order = np.lexsort((ids[indices], scores))
        top_k = order[np.sort(np.unique(ids[indices[order]], return_index=True)[1])[:k]]
        yield np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def _codes(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["code"].to_pylist()), np.uint16).reshape(
        len(table), -1
    )
