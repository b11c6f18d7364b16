"""Fill-in-the-middle training texts: a document is cut in three and its middle moved to the end.

Cuts are chosen in lines or characters but made in bytes. An index of the
exceptions alone, the characters of more than one byte, converts between both.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tables import read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE_BREAK = 10


class WideCharacters:
    """The characters of more than one byte in a UTF-8 buffer: where they start, and the bytes they have beyond one.

    Between two of them positions differ by a constant, so ASCII text costs
    nothing in the index and one subtraction in a conversion.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.at_char = self.at_byte - self.excess[:-1]

    def chars(self, byte: np.ndarray) -> np.ndarray:
        """Characters before the given bytes, which must start a character or end the buffer."""
        return byte - self.excess[np.searchsorted(self.at_byte, byte)]

    def bytes(self, char: np.ndarray) -> np.ndarray:
        """Bytes before the given characters."""
        return char + self.excess[np.searchsorted(self.at_char, char)]


def cut_positions(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and its four cuts in bytes and in characters of the buffer.

    ``bounds`` are the texts' ends in ``data``. The two inner cuts fall after
    ``draw % (units + 1)`` units, the smaller one first.
    """
    wide = WideCharacters(data)
    start, end = bounds[:-1], bounds[1:]
    if unit == "characters":
        first = wide.chars(start)
        units = wide.chars(end) - first
        inner = wide.bytes(first + np.sort(draws % (units + 1), axis=0))
    else:
        breaks = np.flatnonzero(data == LINE_BREAK) + 1
        first, last = np.searchsorted(breaks, start, "right"), np.searchsorted(breaks, end, "right")
        # Characters after the last line break are a line as well.
        open_end = end > np.where(last > first, np.append(breaks, 0)[last - 1], start)
        units = last - first + open_end
        taken = np.sort(draws % (units + 1), axis=0)
        inner = np.where(taken == 0, start, np.where(taken == units, end, np.append(breaks, 0)[np.minimum(first + taken, len(breaks)) - 1]))
    cuts = np.stack([start, *inner, end])
    return units, cuts, wide.chars(cuts)


def rearrange(text: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array, unit: pa.Array, marks: pa.Array) -> pa.Array:
    """Cut every text of a batch and join its parts in the order of its form."""
    text = text.cast(pa.large_binary())
    buffer = text.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    draws = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
    units, cuts, chars = cut_positions(data, bounds, draws, unit[0].as_py() if len(unit) else "lines")
    raw = memoryview(data)
    outputs = []
    for kind, mark, a, b, c, d in zip(form.to_pylist(), marks.to_pylist(), *cuts.tolist()):
        p, s, m = (x.encode() for x in mark)
        if kind == "psm":
            parts = (p, raw[a:b], s, raw[c:d], m, raw[b:c])
        elif kind == "spm":
            parts = (s, raw[c:d], p, raw[a:b], m, raw[b:c])
        else:
            parts = (raw[a:d],)
        outputs.append(b"".join(parts))
    plain = np.array([kind == "plain" for kind in form.to_pylist()], bool)
    return pa.StructArray.from_arrays(
        [pa.array(units, pa.int64()), pa.array(chars[1] - chars[0], pa.int64(), mask=plain), pa.array(chars[2] - chars[1], pa.int64(), mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
        ["units", "prefix_chars", "middle_chars", "output"],
    )


def draws(seed: int, key: Column) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the key alone, so that a repeated run makes the same cuts."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 7, unit: str = "lines", share: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> DataFrame:
    """``docs`` (doc_id, text) with columns form, units, prefix_chars, middle_chars and output.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of
    those as ``spm`` (suffix, prefix, middle), the others as ``psm`` (prefix,
    suffix, middle); ``unit`` is ``lines`` or ``characters``. The rest stays
    ``plain``, and so do null texts, which count as empty, empty ones, and
    those that hold one of the ``marks``; they have no prefix or middle.
    Rows with the same doc_id are cut by the same numbers; a null doc_id counts
    as an empty one. Columns of ``docs`` with a result's name are replaced.
    """
    if unit not in ("lines", "characters"):
        raise ValueError(f"unit must be 'lines' or 'characters', not {unit!r}")
    text = F.coalesce("text", F.lit(""))
    first, second, chosen, order = draws(seed, F.col("doc_id"))
    marked = F.contains(text, F.lit(marks[0])) | F.contains(text, F.lit(marks[1])) | F.contains(text, F.lit(marks[2]))
    form = F.when((text == "") | marked | (chosen % 100 >= share), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    cut = F.arrow_udf(rearrange, "units long, prefix_chars long, middle_chars long, output string")
    parts = cut(text, form, first, second, F.lit(unit), F.array(*map(F.lit, marks)))
    results = ("form", "units", "prefix_chars", "middle_chars", "output")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in results]
    return docs.select(*kept, form.alias("form"), parts.alias("output")).select(*kept, "form", "output.units", "output.prefix_chars", "output.middle_chars", "output.output")


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The original text of a rearranged one. No mark stands in the text itself, so each one splits the output once."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def infilling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is cut at lines for infilling, with checksums of the result and of the text restored from it."""
    made = fill_in_middle(read_documents(spark, base_dir).select("doc_id", "text"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)
