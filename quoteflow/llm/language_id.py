"""Language identification: whole words first, character n-grams for unseen words."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tables import read_documents

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def ngrams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its boundaries marked."""
    marked = f" {word} "
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class BackoffModel:
    """Per-language log frequencies of words and of character n-grams."""

    def __init__(self, counts: pd.DataFrame, longest: int, smoothing: float = 0.5) -> None:
        """``counts`` has rows (n, gram, lang, total); n is 0 for whole words."""
        self.langs = sorted(counts["lang"].unique())
        self.longest = longest
        self.index: list[dict[str, int]] = []
        self.scores: list[np.ndarray] = []
        for n in range(longest + 1):
            part = counts[counts["n"] == n]
            codes, grams = pd.factorize(part["gram"])
            table = np.full((len(grams), len(self.langs)), smoothing)
            np.add.at(table, (codes, np.searchsorted(self.langs, part["lang"])), part["total"])
            self.index.append({g: i for i, g in enumerate(grams)})
            self.scores.append(np.log(table / table.sum(axis=0)) if len(grams) else table)

    def unseen(self, word: str) -> np.ndarray:
        """Mean log frequency of the word's longest n-grams that the model knows; zeros if it knows none."""
        for n in range(self.longest, 0, -1):
            known = [i for g in ngrams(word, n) if (i := self.index[n].get(g)) is not None]
            if known:
                return self.scores[n][known].mean(axis=0)
        return np.zeros(len(self.langs))

    def predict(self, texts: Iterator[str | None]) -> Iterator[tuple[str, float]]:
        backoff = lru_cache(maxsize=100_000)(self.unseen)
        known, table = self.index[0].get, self.scores[0]
        for text in texts:
            words = WORD.findall((text or "").lower())
            if not self.langs or not any(c.isalpha() for w in words for c in w):
                yield UNKNOWN, 0.0
                continue
            rows = [known(w, -1) for w in words]
            seen = np.array([r for r in rows if r >= 0], np.int64)
            total = table[seen].sum(axis=0) + np.zeros(len(self.langs))
            for word, row in zip(words, rows, strict=True):
                if row < 0:
                    total += backoff(word)
            share = np.exp(total - total.max())
            best = int(share.argmax())
            yield self.langs[best], float(share[best] / share.sum())


def sample_limit(rows: int, wanted: int) -> int:
    """The largest 64-bit hash that belongs to a sample of about ``wanted`` of ``rows`` rows."""
    return max(2**64 * min(rows, wanted) // rows - 1, 0) - 2**63


def fit_language_model(labelled: DataFrame, max_documents: int = 10_000, longest: int = 4, min_count: int = 2) -> BackoffModel:
    """Count words and n-grams in a hashed sample of about ``max_documents`` rows of (doc_id, text, lang).

    The sample bounds the model, which the driver builds and every task reads.
    Words and n-grams seen fewer than ``min_count`` times are left to the
    backoff. Rows without text or language teach nothing; with no labelled rows
    the model knows no language. Labelled rows of which the sample holds none,
    such as very many copies of a single row, are an error.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    rows = usable.count()
    sample = usable.where(F.xxhash64("doc_id", "text") <= sample_limit(max(1, rows), max_documents))

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            totals: Counter[tuple[int, str, str]] = Counter()
            for lang, texts in part.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in WORD.findall(t.lower()))
                for word, times in words.items():
                    totals[0, word, lang] += times
                    for n in range(1, longest + 1):
                        for gram in ngrams(word, n):
                            totals[n, gram, lang] += times
            yield pd.DataFrame([(*k, v) for k, v in totals.items()], columns=["n", "gram", "lang", "total"])

    counts = sample.mapInPandas(count, "n int, gram string, lang string, total long")
    counts = counts.groupBy("n", "gram", "lang").agg(F.sum("total").alias("total")).where(F.col("total") >= min_count)
    known = counts.toPandas()
    if known.empty and rows and sample.isEmpty():
        raise ValueError(f"none of {rows} labelled rows is in the sample; raise max_documents")
    return BackoffModel(known, longest)


def language_predictor(spark: SparkSession, model: BackoffModel) -> Callable[[str], Column]:
    """A function of a text column that gives the struct (lang_pred, score)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame(list(shared.value.predict(part)), columns=["lang_pred", "score"])

    return predict


def identify_language(docs: DataFrame, model: BackoffModel) -> DataFrame:
    """``docs`` with lang_pred and score (the winner's posterior); null or letterless texts are ``und`` with score 0.

    Columns of ``docs`` with these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = docs.select(*kept, language_predictor(docs.sparkSession, model)("text").alias("score"))
    return found.select(*kept, "score.lang_pred", "score.score")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold that training never sees."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, base_dir)
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
