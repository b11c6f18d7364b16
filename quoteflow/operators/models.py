"""Models over price ticks: a per-token anomaly scorer and co-movement clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quoteflow.operators.quotes import POSITION
from quoteflow.operators.sequence import previous_in_order
from quoteflow.session import materialize, new_work_dir

MAD_TO_SIGMA = 1.4826   # MAD of a normal distribution times this is its standard deviation


def tick_returns(quotes: DataFrame) -> DataFrame:
    """Each usable quote with the log return from the token's previous quote."""
    narrow = quotes.select("token_symbol", *POSITION, "ts", "coin2usd")
    prev = previous_in_order(narrow, ["token_symbol"], ["ts", *POSITION], ["coin2usd"])
    return prev.withColumn("log_return", F.log(F.col("coin2usd") / F.col("prev_coin2usd")))


def fit_tick_model(returns: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per token: median log return and a robust scale (1.4826 * MAD), from
    mergeable quantile sketches, plus the number of training returns."""
    r = returns.where(F.col("log_return").isNotNull())
    center = r.groupBy("token_symbol").agg(F.percentile_approx("log_return", 0.5, accuracy).alias("center"),
                                           F.count("*").alias("train_returns"))
    dev = (r.join(center, ["token_symbol"], "inner")
           .withColumn("_dev", F.abs(F.col("log_return") - F.col("center")))
           .groupBy("token_symbol").agg(F.percentile_approx("_dev", 0.5, accuracy).alias("_mad")))
    return (center.join(dev, ["token_symbol"], "inner")
            .select("token_symbol", "center", (F.col("_mad") * MAD_TO_SIGMA).alias("scale"), "train_returns"))


def score_ticks(returns: DataFrame, model: DataFrame, threshold: float = 8.0,
                min_train: int = 30, min_scale: float = 1e-6) -> DataFrame:
    """Robust z-score of each quote's log return under its token's model;
    ``is_anomaly`` when the score exceeds ``threshold``. Tokens with fewer than
    ``min_train`` training returns get no score."""
    scored = returns.join(model, ["token_symbol"], "left")
    usable = F.col("train_returns") >= min_train
    score = F.abs(F.col("log_return") - F.col("center")) / F.greatest(F.col("scale"), F.lit(min_scale))
    return scored.select(
        "token_symbol", *POSITION, "ts", "coin2usd", "log_return",
        F.when(usable, score).alias("score"),
        F.when(usable & F.col("log_return").isNotNull(), score > threshold).alias("is_anomaly"),
    )


def tick_anomalies(quotes: DataFrame, train_fraction: float = 0.5, threshold: float = 8.0) -> DataFrame:
    """Learn per-token normal ticks on the earliest ``train_fraction`` of the
    time span and score every quote; ``in_training`` marks the rows learned from."""
    rets = tick_returns(quotes).select("token_symbol", *POSITION, "ts", "coin2usd", "log_return")
    bounds = rets.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    split = lo if lo is None else lo + int((hi - lo) * train_fraction)
    train = rets.where(F.col("ts") <= F.lit(split))
    model = fit_tick_model(train)
    return score_ticks(rets, model, threshold).withColumn("in_training", F.col("ts") <= F.lit(split))


def sparse_vectors(entries: DataFrame, key: str, size: int) -> DataFrame:
    """(``key``, features): one sparse vector of length ``size`` per key, from rows (``key``, idx, z).

    The vectors are saved in the form in which Spark stores them and read back
    as vectors, so that no series passes through Python.
    """
    series = entries.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("idx", "z"))).alias("_e"))
    vector = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).cast("int").alias("size"),
                      F.col("_e.idx").alias("indices"), F.col("_e.z").alias("values"))
    path = new_work_dir(entries.sparkSession, "vectors")
    series.select(key, vector.alias("features")).write.parquet(path)
    schema = StructType([entries.schema[key], StructField("features", VectorUDT())])
    return entries.sparkSession.read.schema(schema).parquet(path)


def return_clusters(bars: DataFrame, k: int = 4, min_returns: int = 10, seed: int = 7,
                    max_iter: int = 100) -> DataFrame:
    """Cluster tokens by the co-movement of their one-minute log returns.

    Each minute bar gives the log return from the token's previous bar, placed
    at the bar's minute. Returns are standardised per token and the series
    scaled to unit length, so the squared distance of two tokens is
    2 - 2 * their correlation (missing minutes count as 0). Lloyd iterations
    (Spark ML k-means) repeat until no centre moves, i.e. assignments settle.
    A token's series has at most one entry per minute of the span. Tokens with
    fewer than ``min_returns`` returns, or with equal ones, have no such series:
    their cluster is null.
    """
    w = Window.partitionBy("token_symbol").orderBy("minute")
    rets = materialize(bars.select("token_symbol", "minute", F.log(F.col("close") / F.lag("close").over(w)).alias("r")))
    stats = materialize(rets.groupBy("token_symbol").agg(F.count("r").alias("returns"), F.avg("r").alias("_mu"),
                                                         F.stddev_pop("r").alias("_sd")))
    keep = stats.where((F.col("returns") >= min_returns) & (F.col("_sd") > 0))
    n_tokens = keep.count()
    if n_tokens < 2:
        alone = (F.col("returns") >= min_returns) & (F.col("_sd") > 0)
        return stats.select("token_symbol", F.when(alone, 0).alias("cluster"), "returns")
    span = rets.agg(F.min(F.unix_seconds("minute")), F.max(F.unix_seconds("minute"))).first()
    size = (span[1] - span[0]) // 60 + 1
    z = (rets.where(F.col("r").isNotNull()).join(keep, ["token_symbol"], "inner")
         .select("token_symbol", ((F.unix_seconds("minute") - span[0]) / 60).cast("int").alias("idx"),
                 ((F.col("r") - F.col("_mu")) / F.col("_sd") / F.sqrt(F.col("returns"))).alias("z")))
    vectors = sparse_vectors(z, "token_symbol", size)
    model = KMeans(k=min(k, n_tokens), seed=seed, maxIter=max_iter, tol=0.0).fit(vectors)
    assigned = model.transform(vectors).select("token_symbol", F.col("prediction").cast("int").alias("cluster"))
    return stats.join(assigned, "token_symbol", "left").select("token_symbol", "cluster", "returns")
