"""I-Match fingerprints: hashes of a text's mid-frequency terms under many random lexicon subsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import Workspace, read_documents

PUNCTUATION = "\n\t\r\f\v.,;:!?()[]{}\"'|*#&$%<>/\\=+_-"
# So many that even a text of two thousand terms has few in each, and an edit leaves most of them alone.
SUBSETS = 4096


def term_hashes(text: str) -> Column:
    """62-bit hashes of the distinct lower-case terms between white space and punctuation; empty for a null text."""
    words = F.split(F.translate(F.lower(F.coalesce(F.col(text), F.lit(""))), PUNCTUATION, " " * len(PUNCTUATION)), " ")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w).bitwiseAND(2**62 - 1)))


def lexicon(docs: DataFrame, least: int, most_share: float) -> DataFrame:
    """Hashes of the terms in the inverse-document-frequency band: in ``least`` documents up to a share of all."""
    counted = docs.select(F.explode(term_hashes("text")).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    return counted.where(F.col("df").between(least, max(least, int(docs.count() * most_share)))).select("term")


def subset_prints(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, prints, edited_prints): a hash for every lexicon subset with terms of the text.

    ``texts`` has rows (doc_id, versions, terms), versions being 1 for the text,
    2 for its edited form or, for terms that both hold, 3. Every term in the band
    belongs to one subset, whatever text it stands in, and a subset's print is
    made of all terms that the text has in it. A text without terms in the
    band is signed by all its terms, and one without any term gets no row.
    """
    listed = texts.select("doc_id", "versions", F.explode("terms").alias("term"))
    # Dealt by document once; both steps below work where the terms then are.
    known = listed.join(terms.withColumn("in_band", F.lit(True)), "term", "left").repartition("doc_id")
    subset = F.pmod(F.shiftright("term", 41), F.lit(SUBSETS)).alias("subset")
    uses = {f"{kind}{v}": (v, kind) for v in (1, 2) for kind in ("band", "every")}

    def mixed(version: int, kind: str) -> Column:
        used = F.col("versions").bitwiseAND(version) != 0
        return F.bit_xor(F.when(used & F.isnotnull("in_band") if kind == "band" else used, F.xxhash64("term")))

    mixes = known.groupBy("doc_id", subset).agg(*[mixed(*use).alias(name) for name, use in uses.items()])
    prints = mixes.groupBy("doc_id").agg(*[F.collect_set(F.when(F.isnotnull(n), F.hash("subset", n))).alias(n) for n in uses])

    def chosen(version: int) -> Column:
        return F.array_sort(F.when(F.size(f"band{version}") > 0, F.col(f"band{version}")).otherwise(F.col(f"every{version}")))

    return prints.select("doc_id", chosen(1).alias("prints"), chosen(2).alias("edited_prints"))


def likeness(a: str, b: str) -> Column:
    """Share of equal prints among all prints of both; texts without prints are like each other only."""
    none = F.array().cast("array<int>")
    one, two = F.coalesce(F.col(a), none), F.coalesce(F.col(b), none)
    return F.when((F.size(one) == 0) & (F.size(two) == 0), 1.0).otherwise(F.size(F.array_intersect(one, two)) / F.size(F.array_union(one, two)))


def document_prints(docs: DataFrame, least: int = 2, most_share: float = 0.05) -> DataFrame:
    """(doc_id, prints) of every document; null and termless texts have null prints."""
    texts = docs.select("doc_id", F.lit(1).alias("versions"), term_hashes("text").alias("terms"))
    found = subset_prints(texts, lexicon(docs, least, most_share)).select("doc_id", "prints")
    return docs.select("doc_id").join(found, "doc_id", "left")


def print_text(prints: str) -> Column:
    """The prints as hexadecimal numbers with dashes between them; empty where there are none."""
    digits = F.transform(prints, lambda x: F.lpad(F.lower(F.right(F.hex(x.cast("long")), F.lit(8))), 8, "0"))
    return F.coalesce(F.array_join(digits, "-"), F.lit(""))


def neighbours(ws: Workspace, docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, next_id, prev_id, prev_chars) with documents in a ring by descending doc_id.

    Ids are sorted in ranges; only the first and last row of each range meet
    in one place.
    """
    ids = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"))
    ids = ws.save(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "ids")
    entry = F.struct("doc_id", "n_chars")
    ends = ids.groupBy("range").agg(F.min(entry).alias("low"), F.max(entry).alias("high"))
    order, ring = Window.orderBy("range"), Window.partitionBy()
    ends = ends.select(
        "range",
        F.coalesce(F.lag("high").over(order), F.max("high").over(ring)).alias("below"),
        F.coalesce(F.lead("low").over(order), F.min("low").over(ring)).alias("above"),
    )
    inside = Window.partitionBy("range").orderBy("doc_id")
    linked = ids.select("*", F.lag(entry).over(inside).alias("lower"), F.lead(entry).over(inside).alias("upper")).join(ends, "range")
    following, before = F.coalesce("lower", "below"), F.coalesce("upper", "above")
    return linked.select("doc_id", "n_chars", following["doc_id"].alias("next_id"), before["doc_id"].alias("prev_id"), before["n_chars"].alias("prev_chars"))


def edit_robustness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every document's fingerprint survives an edit, and how far it differs from its neighbour's.

    The edited text has its last third replaced by the start of the next
    document in descending doc_id order.
    """
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    ws = Workspace(spark, "prints")
    placed = docs.join(ws.save(neighbours(ws, docs), "ring"), "doc_id")
    starts = placed.select(F.col("prev_id").alias("doc_id"), F.substring(F.coalesce("text", F.lit("")), F.lit(1), F.floor(F.col("prev_chars") / 3).cast("int")).alias("start"))
    kept = F.substring(F.coalesce("text", F.lit("")), F.lit(1), F.col("n_chars") - F.floor(F.col("n_chars") / 3).cast("int"))
    edited = placed.join(starts, "doc_id").select("doc_id", "n_chars", "next_id", "text", F.concat(kept, "start").alias("edited"))
    hashed = edited.select("doc_id", "n_chars", "next_id", F.sha2("edited", 256).alias("edited_sha256"), term_hashes("text").alias("a"), term_hashes("edited").alias("b"))
    sides = F.array_except("a", "b"), F.array_except("b", "a"), F.array_intersect("a", "b")
    hashed = ws.save(hashed.select("doc_id", "n_chars", "next_id", "edited_sha256", F.array(*sides).alias("sides")), "terms")
    versions = hashed.select("doc_id", F.posexplode("sides").alias("side", "terms")).select("doc_id", (F.col("side") + 1).alias("versions"), "terms")
    # Saved, the lexicon has a known size: Spark sends a small one to all tasks and deals a large one by term.
    band = ws.save(lexicon(docs, 2, 0.05), "lexicon")
    prints = ws.save(subset_prints(versions, band), "prints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("prints").alias("following"))
    joined = hashed.join(prints, "doc_id", "left").join(following, "next_id", "left")
    return joined.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        print_text("prints").alias("fingerprint"),
        print_text("edited_prints").alias("edited_fingerprint"),
        likeness("prints", "edited_prints").alias("near_edited"),
        likeness("prints", "following").alias("near_next"),
    )
