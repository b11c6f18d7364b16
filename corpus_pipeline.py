"""From raw documents to training sequences: five stages, each saved before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.fuzzy_lines import drop_repeated_lines
from quoteflow.llm.language_id import UNKNOWN, fit_language_model, held_out, language_predictor
from quoteflow.llm.packing import pack_documents
from quoteflow.llm.secrets import redact_secrets
from quoteflow.llm.simhash import simhash_groups
from quoteflow.llm.tables import Workspace, free_name, read_documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts that are null or without letters go."""
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return docs.where(language_predictor(spark, model)("text")["lang_pred"] != UNKNOWN)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that nearly repeat an earlier line of the corpus."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose fingerprints of three-word shingles are within three bits.

    The one with the smallest doc_id stays. Rows have keys of their own here,
    so that repeated and missing ids neither keep copies nor lose documents.
    """
    ws, row = Workspace(spark, "near-copies"), free_name("row", docs)
    rows = ws.save(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = simhash_groups(rows.select(F.col(row).alias("doc_id"), "text"), shingle=3, distance=3)
    placed = groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.col(row).alias("row"))).alias("first"))
    return rows.join(first.select(F.col("first.row").alias(row)), row, "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by the kind of secret."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in sequences of at most 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", keep_first_lines),
    ("SimHash near-dedup", keep_one_near_copy),
    ("secret scan", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir`` after all stages."""
    ws = Workspace(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = ws.save(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            ws.drop(f"stage-{number - 1}")
    return docs
