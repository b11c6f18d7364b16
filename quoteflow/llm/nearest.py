"""Approximate nearest neighbours by randomly rotated one-bit codes, with exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import Workspace


def rotation(dims: int, seed: int = 3) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def usable(vector: str) -> Column:
    """True for vectors of finite numbers that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, dims: int, copies: int) -> DataFrame:
    """(vec_id, vector, code, aligned): the signs of each rotated unit vector, packed, and its product with them.

    Of equal vectors only the ``copies`` with the smallest ids are indexed;
    the others tie with all of these and so never rank among as many nearest.
    """
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    turn = rotation(dims)

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                own = np.stack(part["vector"].to_numpy()).astype(float)
                turned = own / np.linalg.norm(own, axis=1, keepdims=True) @ turn
                codes = np.packbits(turned > 0, axis=1)
                yield part.assign(code=[c.tobytes() for c in codes], aligned=np.abs(turned).sum(axis=1) / np.sqrt(dims))

    kept = vectors.withColumn("_copy", first).where(F.col("_copy") <= copies).drop("_copy")
    return kept.mapInPandas(encode, "vec_id long, vector array<double>, code binary, aligned double")


def search_block(index: DataFrame, queries: pd.DataFrame, dims: int, k: int, spread: float, rows: int = 1024) -> DataFrame:
    """The best ``k`` of every index partition for each query, by exact cosine.

    A code estimates a cosine with an error of ``spread`` standard bounds at
    most. The vectors that look nearest by their codes are scored exactly
    first; another is reranked only if its estimate plus the bound reaches the
    k-th best score found.
    """
    ids = queries["vec_id"].to_numpy()
    asked = np.stack(queries["vector"].to_numpy()).astype(float)
    lengths = np.linalg.norm(asked, axis=1)
    turned = (asked / lengths[:, None] @ rotation(dims)).T / np.sqrt(dims)

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, found = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)
        for part in parts:
            for at in range(0, len(part), rows):
                block = part.iloc[at : at + rows]
                own, own_ids = np.stack(block["vector"].to_numpy()), block["vec_id"].to_numpy()
                aligned = block["aligned"].to_numpy()[:, None]
                signs = np.unpackbits(np.frombuffer(b"".join(block["code"]), np.uint8).reshape(len(block), -1), axis=1, count=dims) * 2.0 - 1
                estimate = signs @ turned / aligned
                bound = spread * np.sqrt(np.maximum(0, 1 - aligned**2) / (dims - 1 or 1)) / aligned
                estimate[own_ids[:, None] == ids] = -np.inf
                sizes = np.linalg.norm(own, axis=1)

                def cosines(row: np.ndarray, query: np.ndarray) -> np.ndarray:
                    return np.einsum("ij,ij->i", own[row], asked[query]) / (sizes[row] * lengths[query])

                lead = np.argpartition(-estimate, min(4 * k, len(block)) - 1, axis=0)[: 4 * k]
                every = np.broadcast_to(np.arange(len(ids)), lead.shape)
                known = np.where(np.isneginf(estimate[lead, every]), -np.inf, cosines(lead.reshape(-1), every.reshape(-1)).reshape(lead.shape))
                floor = np.maximum(scores[:, -1], np.sort(known, axis=0)[-k] if len(lead) >= k else -np.inf)
                near = estimate + bound >= floor - 1e-9
                near[lead, every] = True
                row, query = np.nonzero(near & ~np.isneginf(estimate))
                exact = cosines(row, query)
                best = pd.DataFrame({"q": np.concatenate([query, np.repeat(np.arange(len(ids)), k)]), "s": np.concatenate([exact, scores.reshape(-1)]), "i": np.concatenate([own_ids[row], found.reshape(-1)])})
                best = best.sort_values(["q", "s", "i"], ascending=[True, False, True])
                best = best[best.groupby("q").cumcount() < k]
                scores, found = best["s"].to_numpy().reshape(-1, k), best["i"].to_numpy().reshape(-1, k)
        hit = scores.reshape(-1) > -np.inf
        yield pd.DataFrame({"query_id": np.repeat(ids, k)[hit], "vec_id": found.reshape(-1)[hit], "score": scores.reshape(-1)[hit]})

    return index.mapInPandas(scan, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, spread: float = 4.0, block: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other vectors of largest cosine for each query, ties to smaller ids.

    ``vectors`` has vec_id and vector. Null, zero and non-finite vectors take
    no part, and vectors are compared with those of their own length. Queries
    are asked in hash blocks of about ``block``, each against all these rows.
    """
    ws = Workspace(vectors.sparkSession, "nearest")
    good = vectors.where(usable("vector")).select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    queries = ws.save(good.where(is_query), "queries")
    results = []
    for dims, count in queries.groupBy(F.size("vector")).count().collect():
        alike = F.size("vector") == dims
        index = ws.save(build_index(good.where(alike), dims, k + 1), f"index-{dims}")
        blocks = -(-count // block)
        for number in range(blocks):
            asked = queries.where(alike & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)).toPandas()
            if len(asked):
                results.append(search_block(index, asked, dims, k, spread))
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
