"""Secret scans through a trigram index: only texts that hold a rule's trigrams are searched by it."""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tables import Workspace, free_name, read_documents


@dataclass(frozen=True)
class Rule:
    """A kind of secret: every match of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# What a credential looks like: an assignment to a telling name, a cloud access key id, a long hexadecimal run.
# The hexadecimal pattern holds its least length itself, since its matches are whole runs.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def literal_runs(pattern: str) -> list[list[str]]:
    """Ways to match the pattern, each as the lower-case literal texts that every such match holds.

    Literals, groups, alternatives and optional parts are expanded; anything
    else ends the current text.
    """

    def expand(parts: list, ways: list[list[str]]) -> list[list[str]]:
        for kind, value in parts:
            if kind is op.LITERAL:
                ways = [[*way[:-1], way[-1] + chr(value).lower()] for way in ways]
            elif kind is op.SUBPATTERN:
                ways = expand(value[-1], ways)
            elif kind is op.BRANCH:
                ways = [way for choice in value[1] for way in expand(choice, ways)]
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1) and all(k is op.LITERAL for k, _ in value[2]):
                ways = ways + expand(value[2], ways)
            else:
                ways = [[*way, ""] for way in ways]
        return ways

    return expand(_parser.parse(pattern), [[""]])


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Trigram sets of which a matching text, lower-cased, holds at least one whole set; None if a match needs no trigram."""
    sets = [{run[i : i + 3] for run in way for i in range(len(run) - 2)} for way in literal_runs(pattern)]
    return [s for i, s in enumerate(sets) if s not in sets[:i]] if all(sets) else None


def trigram_candidates(ws: Workspace, docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds) of the documents in which a rule's trigrams all occur.

    The index lists, for every trigram that a rule asks for, the documents
    holding it; a rule's lists are intersected by counting. Rows that share a
    doc_id, or have none, count as one document.
    """
    queries = [(f"{r.kind}/{i}", r.kind, t, len(s)) for r in rules for i, s in enumerate(trigram_query(r.pattern) or ()) for t in sorted(s)]
    wanted = sorted({t for _, _, t, _ in queries})
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), t) for t in wanted]))
    postings = ws.save(docs.select("doc_id", F.explode(held).alias("trigram")), "postings")
    asked = docs.sparkSession.createDataFrame(queries, "query string, kind string, trigram string, needed long")
    found = postings.join(F.broadcast(asked), "trigram").groupBy("doc_id", "query", "kind", "needed").agg(F.collect_set("trigram").alias("held")).where("size(held) = needed")
    return ws.save(found.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")), "candidates")


def match_spans(text: str, rule: Rule, rank: int) -> Column:
    """Spans (start, rank, end) of a rule's matches in code points, leftmost first and without overlap.

    The text between matches and the matches themselves are listed by the same
    pattern, so their running lengths give the positions.
    """
    pattern = F.lit(rule.pattern)
    gaps, whole, group = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), group.alias("part"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        found = F.when(F.char_length(x["part"]) >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(F.col(text).rlike(rule.pattern), spans).otherwise(none)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, name: str = "found") -> DataFrame:
    """``docs`` with a column ``name``: the secrets of each text as (start, rank, end) by position, rank being the rule's number.

    Positions count code points and ``end`` is exclusive. A null text holds
    nothing. Rules without mandatory trigrams are tried on every text. A column
    of ``docs`` that is called ``name`` already is replaced.
    """
    ws = Workspace(docs.sparkSession, "secrets")
    candidates = trigram_candidates(ws, docs, rules).withColumnRenamed("doc_id", "_id").withColumnRenamed("kinds", "_kinds")
    joined = docs.join(candidates, docs["doc_id"].eqNullSafe(candidates["_id"]), "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    spans = []
    for rank, rule in enumerate(rules):
        found = match_spans("text", rule, rank)
        spans.append(found if trigram_query(rule.pattern) is None else F.when(F.array_contains(candidates["_kinds"], rule.kind), found).otherwise(none))
    return joined.select(*[docs[c] for c in docs.columns if c.lower() != name.lower()], F.coalesce(F.array_sort(F.concat(*[F.coalesce(s, none) for s in spans])), none).alias(name))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by its kind in brackets; null and clean texts and all other columns stay as they are."""
    text = F.col("text")
    kinds = F.array(*[F.lit(f"[{r.kind}]") for r in rules])

    def step(state: Column, span: Column) -> Column:
        # A span that begins inside an earlier one extends it without a second mark.
        start, end = F.greatest(span["start"], state["at"]), F.greatest(span["end"], state["at"])
        clear = F.substring(text, state["at"] + 1, start - state["at"])
        mark = F.when(span["start"] >= state["at"], F.get(kinds, span["rank"])).otherwise("")
        return F.struct(end.alias("at"), F.concat(state["out"], clear, mark).alias("out"))

    name = free_name("found", docs)
    found = scan_secrets(docs, rules, name)
    clean = F.aggregate(name, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return found.select(*[F.when(F.size(name) > 0, clean).otherwise(text).alias(c) if c == "text" else found[c] for c in docs.columns])


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the number of secrets of each kind and their spans, as text and as a checksum."""
    found = scan_secrets(read_documents(spark, base_dir).select("doc_id", "text"))
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    spans = F.array_join(F.transform("found", lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x["start"], x["end"])), ",")
    ranks = F.transform("found", lambda x: x["rank"])
    counts = [F.size(F.filter(ranks, F.lit(i).__eq__)).cast("long").alias(f"n_{r.kind}") for i, r in enumerate(RULES)]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
