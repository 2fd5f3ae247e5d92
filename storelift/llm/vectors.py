"""Exact top-k search over vectors by a three-phase uniform threshold.

A vector's components are cut into slices, and an inner product is the sum of its
slices' products. First, every block of vectors lists the best of each slice; the
k-th best whole score among all those lists is a safe cutoff for a query, as k
vectors reach it. Second, the cutoff goes back to the blocks, and each collects
the vectors with at least an even share of the cutoff in some slice: a vector
without any such slice can't reach it. Third, only their whole scores are resolved.
Of a block's vectors, each query thus receives few, however many blocks there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelift.session import ensure_checkpoint_dir, ship_package
from storelift.tables import read_table

# More slices ask for smaller shares of the cutoff, which more vectors have.
SLICES = 2
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192
BLOCK_SCHEMA = "lane int, ids binary, vectors binary, width int, cutoffs binary"


def pack_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Put the rows (id, vector, and perhaps cutoff) of each partition into blocks of a bounded size.

    Shorter vectors are filled up with zeros. ``lane`` is the partition's number.
    """
    has_cutoff = "cutoff" in vectors.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, size):
                part = batch.slice(lo, size)
                lists = part.column("vector")
                lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
                width = int(lengths.max())
                block = np.zeros((part.num_rows, width))
                block[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                cutoffs = part.column("cutoff").to_numpy(zero_copy_only=False).astype(np.float64) if has_cutoff else np.zeros(0)
                yield pa.RecordBatch.from_pylist([{
                    "lane": part.column("lane")[0].as_py(), "ids": part.column("id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes(),
                    "vectors": block.astype(np.float32 if np.abs(block).max(initial=0) < 1 << 24 else np.float64).tobytes(),
                    "width": width, "cutoffs": cutoffs.tobytes(),
                }], schema=pa.schema([("lane", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32()),
                                      ("cutoffs", pa.binary())]))

    return vectors.withColumn("lane", F.spark_partition_id()).mapInArrow(pack, BLOCK_SCHEMA)


def slice_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """The inner products of all queries and vectors, slice by slice."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width
    kind = np.float32 if largest < 1 << 24 else np.float64
    cuts = np.linspace(0, width, min(SLICES, width) + 1).astype(int)
    return [queries[:, a:b].astype(kind) @ vectors[:, a:b].astype(kind).T for a, b in zip(cuts, cuts[1:])]


def best_of_slices(scores: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k best entries of every slice, each once."""
    rows = np.arange(len(scores[0]))[:, None]
    listed = np.zeros(scores[0].shape, dtype=bool)
    for part in scores:
        listed[rows, np.argpartition(-part, min(k, part.shape[1]) - 1, axis=1)[:, :k]] = True
    return np.nonzero(listed)


def sufficient(scores: list[np.ndarray], cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns whose score in some slice is at least an even share of the cutoff."""
    share = (cutoffs / len(scores))[:, None]
    enough = scores[0] >= share
    for part in scores[1:]:
        enough |= part >= share
    return np.nonzero(enough)


def compare_blocks(queries: DataFrame, vectors: DataFrame, k: int, use_cutoffs: bool) -> DataFrame:
    """Scores of every block of vectors for every query: (query_id, vec_id, score), k for each block and query at most."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                wanted, found = (np.frombuffer(row[x], np.float32 if len(row[x]) == 4 * n * row[w] else np.float64).reshape(n, row[w])
                                 for x, n, w in (("query_vectors", len(query_ids), "query_width"), ("vectors", len(ids), "width")))
                parts = slice_scores(wanted, found)
                own = query_ids[:, None] == ids
                for part in parts:
                    part[own] = -np.inf
                cutoffs = np.frombuffer(row["cutoffs"], np.float64) if use_cutoffs else np.full(len(query_ids), -np.inf)
                rows, columns = sufficient(parts, cutoffs) if use_cutoffs else best_of_slices(parts, k)
                # Only the entries that passed get a whole score.
                score = sum(part[rows, columns] for part in parts)
                reached = (score >= cutoffs[rows]) & (score > -np.inf)
                rows, columns, score = rows[reached], columns[reached], score[reached]
                order = np.lexsort((ids[columns], -score, rows))
                rows, columns, score = rows[order], columns[order], score[order]
                first = np.searchsorted(rows, rows)
                best = np.arange(len(rows)) - first < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[rows[best]]), pa.array(ids[columns[best]]), pa.array(score[best].astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    lanes = vectors.select("lane").distinct()
    dealt = (
        queries.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.col("width").alias("query_width"), "cutoffs",
                       F.explode(F.lit([x["lane"] for x in lanes.collect()]).cast("array<int>")).alias("lane"))
    )
    pairs = dealt.join(vectors.drop("cutoffs"), "lane")
    return pairs.mapInArrow(compare, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k highest inner products of every query with the other vectors, exactly.

    ``vectors`` has vec_id and vector, an array of whole numbers. Returns query_id,
    rank (from 1), vec_id and score; equal scores go to the smaller vec_id, and a
    query with fewer than k others gets all. Rows with a null id or vector, or a
    null or non-finite component, take no part. Rows with the query's own id are
    not its results; other repeated rows count each. Sums must stay below 2^53.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").alias("id"), F.col("vector").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    usable = usable.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    parts = max(1, -(-usable.count() // VECTOR_BLOCK))
    blocks = pack_blocks(usable.select("id", "vector").repartition(parts), VECTOR_BLOCK).checkpoint()
    queries = usable.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    lists = compare_blocks(pack_blocks(queries, QUERY_BLOCK), blocks, k, use_cutoffs=False)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lists.withColumn("rank", F.row_number().over(by_score))
    cutoffs = ranked.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("cutoff"))
    queries = queries.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    entries = compare_blocks(pack_blocks(queries, QUERY_BLOCK), blocks, k, use_cutoffs=True)
    ranked = entries.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest scores of every twentieth embedding, components counted in whole 64ths."""
    embeddings = read_table(spark, folder, "embeddings")
    # Non-finite components stay as they are, for the search to leave out.
    whole = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(
        F.floor(x.cast("double") * 64).cast("double")))
    return top_k(embeddings.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0, k=20)
