"""SimHash near-duplicates by covering locality-sensitive hashing.

A fingerprint holds the majority bits of a document's shingle hashes. Near
copies differ in few bits. The covering masks guarantee that any two
fingerprints within the radius agree on all bits of at least one mask, so no
pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.components import link_buckets, shared_buckets
from quoteflow.llm.tables import Workspace, read_documents

LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in over half of ``hashes``.

    Counts are kept in eight one-byte lanes per word over runs of 255 hashes.
    """
    runs = np.concatenate([hashes, np.zeros(-len(hashes) % 255, np.uint64)]).reshape(-1, 255)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = ((runs >> np.uint64(bit)) & LANES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(counts.reshape(-1) * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; zero where there are no words.

    Words are runs without ASCII white space, A to Z lower-cased.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64))


def covering_masks(distance: int, seed: int = 7) -> list[int]:
    """2^(distance+1) - 1 signed 64-bit masks; any ``distance`` bit positions are all outside at least one mask.

    Each bit position gets a random vector over GF(2) of distance + 1
    components, and mask v holds the positions whose vector has an odd product
    with v. At most ``distance`` vectors never span the whole space, so some v
    is orthogonal to all of them.
    """
    vectors = np.random.default_rng(seed).integers(0, 2 ** (distance + 1), 64).tolist()
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 2 ** (distance + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document."""

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "fingerprint": [fingerprint(t, shingle) for t in part["text"]]})

    return docs.select("doc_id", "text").mapInPandas(batches, "doc_id long, fingerprint long")


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents grouped by chains of fingerprints within ``distance`` bits.

    component_id is the smallest doc_id of the group. Null and wordless texts
    have fingerprint zero and are grouped like any other; an empty table gives
    an empty result; other columns of ``docs`` are ignored. Equal fingerprints
    are compared once, so thousands of copies cost one row per mask.
    """
    ws = Workspace(docs.sparkSession, "simhash")
    prints = ws.save(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    keys = [F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("bits")) for i, m in enumerate(covering_masks(distance))]
    members = distinct.select(F.explode(F.array(*keys)).alias("bucket"), F.col("fingerprint").alias("node"), F.lit(0).alias("size"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    linked = link_buckets(ws, shared_buckets(ws, members), lambda pairs: pairs.where(near))
    parts = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left")
    parts = parts.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part"))
    parts = ws.save(parts, "parts")
    least = parts.groupBy("part").agg(F.min("first_id").alias("component_id"))
    return prints.join(parts.join(least, "part").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash (hex) and the smallest doc_id of its near-duplicate group."""
    groups = simhash_groups(read_documents(spark, base_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
