"""SentencePiece encoding and decoding by a weighted transducer and its shortest path.

The normaliser (a leading space, spaces as U+2581), the pieces and the byte
fallback are compiled into one transducer over characters. Its state is the
last piece emitted; an arc to a next piece weighs nothing if merging would
leave the two pieces as they are, and infinitely much otherwise. One path
through a text has finite weight, and it is the model's own encoding.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quoteflow.llm.tables import read_documents

SPACE = "▁"
# Longer words, such as texts without spaces, are encoded anew each time.
KEPT_LENGTH = 40


class EncodedWords(dict):
    """Ids of words with their leading spaces, as bytes of 32-bit numbers; emptied when ``most`` are kept."""

    def __init__(self, encode_word, most: int) -> None:
        super().__init__()
        self.encode_word, self.most = encode_word, most

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word.replace(" ", SPACE))
        if len(word) <= KEPT_LENGTH:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


def word_pattern(joined: set[str]) -> re.Pattern:
    """Words with their leading spaces, cut at punctuation and line breaks unless one of the pairs ``joined`` in pieces is there."""
    marks = set(string.punctuation + "\n\r\t")
    after_word = marks - {b for a, b in joined if a.isalnum()}
    single = marks - {a for a, b in joined} - {b for a, b in joined if a != SPACE}
    closing, alone = (re.escape("".join(sorted(c))) for c in (after_word, single))
    kinds = [rf"[^\W_]++(?=[{closing}])"] * bool(after_word) + [f"[{alone}]"] * bool(single) + [f"[^ {alone}]+"]
    return re.compile(f" *(?:{'|'.join(kinds)})| +")


class PieceCodes(dict):
    """Ids of pieces as bytes of 32-bit numbers; a character that is no piece goes out as its bytes."""

    def __init__(self, pieces: dict[str, int], byte_ids: dict[int, int]) -> None:
        super().__init__({p: np.int32(i).tobytes() for p, i in pieces.items()})
        self.byte_ids = byte_ids

    def __missing__(self, char: str) -> bytes:
        return np.array([self.byte_ids[b] for b in char.encode()], np.int32).tobytes()


class PieceArcs(dict):
    """What a state and the next character lead to: the next state, and the pieces that end there, longest first.

    The state is the longest end of the text so far that begins some piece, so
    every piece that ends at a character is an end of the state there. Arcs are
    made when they are first taken, and emptied when ``most`` are kept.
    """

    def __init__(self, pieces: Iterable[str], most: int) -> None:
        super().__init__()
        self.most = most
        self.pieces = set(pieces)
        self.begun = {p[:i] for p in self.pieces for i in range(1, len(p) + 1)}

    def __missing__(self, taken: str) -> tuple[str, list[tuple[str, int]]]:
        state = next((taken[i:] for i in range(len(taken)) if taken[i:] in self.begun), "")
        if len(self) >= self.most:
            self.clear()
        self[taken] = found = state, [(state[i:], len(state) - i) for i in range(len(state) - 1) if state[i:] in self.pieces]
        return found


class PieceTransducer:
    """A byte-pair SentencePiece model with byte fallback, compiled for shortest-path encoding."""

    def __init__(self, model_file: str, cache: int = 300_000) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes = {i: int(model.id_to_piece(i)[3:-1], 16) for i in range(size) if model.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        plain = [i for i in range(size) if i not in self.bytes and not model.is_control(i) and not model.is_unknown(i)]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.raw = [p.replace(SPACE, " ").encode() for p in map(model.id_to_piece, range(size))]
        for i, b in self.bytes.items():
            self.raw[i] = bytes([b])
        self.raw = pa.array(self.raw, pa.binary())
        self.score = {p: model.get_score(i) for p, i in self.pieces.items()}
        # Characters that meet inside some piece; no path crosses between two others.
        self.joined = {p[i : i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.runs = word_pattern(self.joined)
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("a piece goes on after a space, so words can't be encoded apart")
        # The step at which merging makes a piece; single characters are there from the start.
        self.order = {p: -1.0 if len(p) == 1 else -score for p, score in self.score.items()}
        self.halves = lru_cache(maxsize=None)(self._halves)
        self.arcs = PieceArcs((p for p in self.pieces if len(p) > 1 and self.halves(p)), cache)
        self.codes = PieceCodes(self.pieces, self.byte_ids)
        self.stays = lru_cache(maxsize=cache)(self._stays)
        self.short_path = lru_cache(maxsize=cache)(self.path)
        self.words = EncodedWords(self.encode_word, cache)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two symbols whose merge makes ``piece``, or None if merging never gets there.

        Neighbouring symbols merge highest score first, then leftmost.
        """
        parts = list(piece)
        while len(parts) > 2:
            score, at = max((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -np.inf:
                return None
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts[0], parts[1]

    def _stays(self, left: str, right: str) -> bool:
        """Whether the arc from ``left`` to ``right`` weighs nothing, as all arcs from the start do.

        Undoes the merges on both sides of the border, latest first. The arc
        is barred if a merge across the border would have come before the one
        just undone; of two equal merges the left one comes first.
        """
        limit = np.inf
        while left:
            across = self.order.get(left + right)
            if across is not None and across < limit:
                return False
            a, b = self.order.get(left, -1.0), self.order.get(right, -1.0)
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, self.halves(left)[1]
            else:
                limit, right = b + 0.5, self.halves(right)[0]
        return True

    def encode_word(self, word: str) -> bytes:
        """Ids of one normalised word, whose parts between unjoined characters have paths of their own."""
        if self.joined.issuperset(map(add, word, word[1:])):
            return self.short_path(word) if len(word) <= KEPT_LENGTH else self.path(word)
        ids: list[bytes] = []
        start = 0
        for end in range(1, len(word) + 1):
            if end == len(word) or word[end - 1 : end + 1] not in self.joined:
                part = word[start:end]
                ids.append(self.short_path(part) if len(part) <= KEPT_LENGTH else self.path(part))
                start = end
        return b"".join(ids)

    def path(self, word: str) -> bytes:
        """Ids on the shortest path through ``word``."""
        arcs, stays = self.arcs, self.stays
        last = [""]  # the piece that ends the path to each character
        state = ""
        for char in word:
            state, ending = arcs[state + char]
            for piece, length in ending:
                if stays(last[-length], piece):
                    break
            else:
                piece = char  # no longer piece fits
            last.append(piece)
        pieces: list[str] = []
        end = len(word)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return b"".join(map(self.codes.__getitem__, reversed(pieces)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The model's ids for each text, without start and end marks; null for null."""
        # Each word is a path of its own since no piece crosses into the next.
        coded = [b"".join(map(self.words.__getitem__, self.runs.findall(" " + t))) if t else b"" for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, coded)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)), mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts that ``encode`` turned into ``ids``."""
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.raw.take(ids.flatten()), mask=ids.is_null())
        texts = pc.binary_join(pieces, b"").to_pylist()
        return pa.array([None if t is None else t.decode(errors="replace").removeprefix(" ") for t in texts], pa.string())


MODELS: dict[str, PieceTransducer] = {}


def load_transducer(model_file: str) -> PieceTransducer:
    """The compiled model, once per Python process."""
    if model_file not in MODELS:
        MODELS[model_file] = PieceTransducer(model_file)
    return MODELS[model_file]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids``; a null text has none, an empty one an empty list.

    A column of that name is replaced. ``model_file`` must be readable by every executor.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return load_transducer(model_file).encode(texts)

    return docs.withColumn("piece_ids", encode("text"))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``piece_ids``; a column of that name is replaced."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return load_transducer(model_file).decode(ids)

    return encoded.withColumn("decoded", decode("piece_ids"))


def encoded_documents(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding them gives the text back."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = decode_pieces(encode_pieces(read_documents(spark, base_dir).select("doc_id", "text"), model_file), model_file)
    return docs.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))
