"""Best-fit packing of documents into fixed-length token sequences by bin completion."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm.tables import Workspace, read_documents


# Byte-level tokenizers write a byte as the character of its number if that is printable, else as the next one from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: b for b in PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


class WordCache:
    """Token ids of whole texts, encoding each distinct white-space-free chunk once.

    Only for byte-level tokenizers that never join text across white space,
    lower the case and split letters from punctuation, so that chunks can be
    encoded alone and plain words go straight to the merging model. The cache
    is emptied when it holds ``limit`` chunks.
    """

    def __init__(self, path: str, limit: int = 500_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.marks: dict[bytes, list[int]] = {b"": []}

    def encode_chunk(self, chunk: bytes) -> list[int]:
        word = chunk.rstrip(b".,")
        plain = normalize("NFC", word.decode()).lower()
        if not plain.isalpha() or max(plain) > "\u024f":
            return self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids
        mark = chunk[len(word) :]
        if mark not in self.marks:
            self.marks[mark] = self.tokenizer.encode(mark.decode(), add_special_tokens=False).ids
        written = plain if plain.isascii() else plain.encode().decode("latin-1").translate(BYTE_CHARS)
        return [token.id for token in self.model.tokenize(written)] + self.marks[mark]

    def learn(self, chunks: set[bytes]) -> None:
        found = [self.encode_chunk(c) for c in chunks]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.rows.update(zip(chunks, range(len(self.rows), len(self.rows) + len(chunks)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))])

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        if len(self.rows) > self.limit:
            self.clear()
        raw = [(t or "").encode() for t in texts]
        # A special token's text is matched as written, so its case stays.
        split = [(r if b"<|" in r else r.lower()).split() for r in raw]
        if new := {c for chunks in split for c in chunks if c not in self.rows}:
            self.learn(new)
        for chunks in split:
            rows = np.fromiter(map(self.rows.__getitem__, chunks), np.int64, len(chunks))
            sizes = self.sizes[rows]
            ends = np.cumsum(sizes)
            yield self.ids[np.repeat(self.starts[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


CACHES: dict[str, WordCache] = {}


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenized pieces (doc_id, piece, start, length, ids) of every document, each document closed by ``end_id``.

    Only documents longer than ``capacity`` are cut. ``tokenizer`` is the
    path of a tokenizer file that every executor can read. A null text counts
    as empty: its single piece is the end id.
    """

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = CACHES.setdefault(tokenizer, WordCache(tokenizer))
        for part in parts:
            for at in range(0, len(part), 500):
                block, rows = part.iloc[at : at + 500], []
                for doc_id, ids in zip(block["doc_id"], cache.encode(block["text"].tolist()), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        rows.append((doc_id, piece, start, min(capacity, len(ids) - start), ids[start : start + capacity].astype("<u4").tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(batches, "doc_id long, piece int, start long, length long, ids binary")


class Lengths:
    """A multiset of lengths with a bit set of those left, for quick 'largest at most' look-ups."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self.count = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.left = sum(1 << i for i, n in enumerate(self.count) if n)

    def largest(self, at_most: int) -> int:
        return (self.left & ((2 << at_most) - 1)).bit_length() - 1 if at_most > 0 else 0

    def take(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            self.left ^= 1 << length

    def put_back(self, length: int) -> None:
        self.left |= 1 << length
        self.count[length] += 1


def best_filling(lengths: Lengths, room: int, nodes: float) -> list[int]:
    """Lengths that fill ``room`` with the least waste found in ``nodes`` branches.

    Depth first, largest length first: the first leaf is the best-fit
    filling and becomes the incumbent. A branch is cut when even its largest
    remaining length, alone or followed by the smallest one, can't beat the
    incumbent, which skips fillings that a longer one dominates.
    """
    best: tuple[int, list[int]] = (room, [])
    smallest = (lengths.left & -lengths.left).bit_length() - 1

    def branch(space: int, top: int, chosen: list[int]) -> None:
        nonlocal best, nodes
        length = lengths.largest(min(space, top))
        if length <= 0:
            if space < best[0]:
                best = space, list(chosen)
            return
        while length > 0 and best[0] > 0 and nodes > 0:
            if space - length >= best[0] and space - length < smallest:
                return  # nothing more fits beside this or a shorter length until two of them do
            nodes -= 1
            lengths.take(length)
            chosen.append(length)
            branch(space - length, length, chosen)
            chosen.pop()
            lengths.put_back(length)
            length = lengths.largest(length - 1)

    branch(room, room, [])
    return best[1]


def complete_bins(sizes: np.ndarray, capacity: int, nodes: int | None = 400) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of every item: bins are completed around the largest item left.

    At most ``nodes`` branches are tried for a bin; with None the search ends
    only when no filling wastes less.
    """
    order = np.argsort(sizes, kind="stable")
    first = np.searchsorted(sizes[order], np.arange(capacity + 2))
    lengths, used = Lengths(sizes, capacity), [0] * (capacity + 1)
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    number = 0
    while (length := lengths.largest(capacity)) > 0:
        lengths.take(length)
        filling = best_filling(lengths, capacity - length, float("inf") if nodes is None else nodes) if capacity > length and lengths.left else []
        for other in filling:
            lengths.take(other)
        offset = 0
        for item in [length, *filling]:
            row = order[first[item] + used[item]]
            used[item] += 1
            bins[row], offsets[row] = number, offset
            offset += item
        number += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, rows: int, capacity: int = 2048, group_rows: int = 50_000, nodes: int | None = 400) -> DataFrame:
    """``pieces`` (with doc_id, piece, length) plus the sequence_id and offset of each.

    The ``rows`` pieces are dealt by hash into groups of about ``group_rows``,
    and each group is packed in one task; a group wastes part of its last
    sequences only, so the count stays near the total length over ``capacity``.
    """
    groups = -(-rows // group_rows) or 1

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "piece"], ignore_index=True)
        number, offset = complete_bins(part["length"].to_numpy(), capacity, nodes)
        return part.drop(columns="_group").assign(sequence_id=part["_group"] * 2**32 + number, offset=offset)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: one row per piece with its place and checksum."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, base_dir), tokenizer)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, nodes: int | None = 400) -> DataFrame:
    """Cut, checksum and pack ``docs``; the ids themselves come from ``cut_documents``.

    ``nodes`` bounds the search for each sequence's filling, see ``complete_bins``.
    Only doc_id and text are read; rows that share a doc_id are cut and packed each on its own.
    """

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(zlib.crc32).astype("int64")

    pieces = cut_documents(docs, tokenizer, capacity)
    pieces = pieces.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"))
    pieces = Workspace(docs.sparkSession, "packing").save(pieces, "pieces")
    return pack_pieces(pieces, pieces.count(), capacity, nodes=nodes)
