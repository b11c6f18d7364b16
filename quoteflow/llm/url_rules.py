"""URL filters: written rules first, then rules mined from what the written ones say of other pages."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tables import Workspace

# Verdicts on a host with all its subdomains, where the path starts as given.
WRITTEN_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
DEFAULT = "allow"
VERDICT = "verdict="


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """What rules can speak of: six properties of a URL, each at most once, without the empty ones.

    A URL thus has at most 63 combinations of tokens, however long it is, which bounds what mining can find.
    """
    labels = F.split(host, r"\.")
    last = F.regexp_extract(path, "[^/]*$", 0)
    properties = {
        "top": F.element_at(labels, -1),
        "site": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."),
        "host": host,
        "first": F.get(labels, F.lit(0)),
        "folder": F.regexp_extract(path, "^/([^/]+)/", 1),
        "ending": F.regexp_extract(last, r"\.([^.]+)$", 1),
    }
    return F.array_compact(F.array(*[F.when(value != "", F.concat(F.lit(f"{name}="), value)) for name, value in properties.items()]))


def written_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """(rule, verdict) of the longest written rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_rules(pages: DataFrame, min_support: float = 0.005, min_confidence: float = 0.6) -> DataFrame:
    """Rules (tokens, verdict, confidence, support) mined from pages (tokens, verdict), verdict being null where unknown.

    A rule says that among all pages with its tokens, unknown ones included,
    at least ``min_confidence`` have its verdict, and that these make up
    ``min_support`` of all pages. Since a page has few combinations of tokens,
    at most 63 / ``min_support`` rules exist at any number of pages.
    """
    ws = Workspace(pages.sparkSession, "url-rules")
    label = F.when(F.col("verdict").isNotNull(), F.array(F.concat(F.lit(VERDICT), "verdict"))).otherwise(F.array())
    baskets = ws.save(pages.select(F.concat("tokens", label).alias("items")), "baskets")
    model = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets)
    sets = ws.save(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"), "sets")
    labels = F.filter("items", lambda x: F.startswith(x, F.lit(VERDICT)))
    judged = sets.where((F.size(labels) == 1) & (F.size("items") > 1)).select(F.array_except("items", labels).alias("items"), F.substring(labels[0], len(VERDICT) + 1, 1 << 30).alias("verdict"), F.col("freq").alias("support"))
    rules = judged.join(sets, "items").withColumn("confidence", F.col("support") / F.col("freq")).where(F.col("confidence") >= min_confidence)
    # Each rule is listed under its rarest token, where the fewest pages look.
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("token"), F.col("freq").alias("pages"))
    keys = rules.select("items", "verdict", F.explode("items").alias("token")).join(single, "token").groupBy("items", "verdict").agg(F.min_by("token", F.struct("pages", "token")).alias("token"))
    return ws.save(rules.join(keys, ["items", "verdict"]).select("token", F.col("items").alias("tokens"), "verdict", "confidence", "support"), "rules")


def judge_urls(pages: DataFrame, written: tuple[tuple[str, str, str], ...] = WRITTEN_RULES, min_support: float = 0.005, min_confidence: float = 0.6) -> DataFrame:
    """``pages`` (url) with columns host, path, rule, verdict and reason.

    The longest written rule decides; its verdicts are also the labels from
    which further rules are mined. Where no written rule fits, the mined rule
    of the highest confidence does, then that of the highest support, then the
    first by its tokens, which ``reason`` names. Without any rule a page is
    allowed. A null URL or one without ``://`` has an empty host and path.
    Repeated rows are judged alike. Columns of ``pages`` with a result's name
    are replaced.
    """
    results = ("host", "path", "rule", "verdict", "reason")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in results]
    host, path = F.translate(url_part(F.col("url"), 1), ascii_uppercase, ascii_lowercase), url_part(F.col("url"), 2)
    split = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"))
    known = split.select("*", url_tokens(F.col("host"), F.col("path")).alias("tokens"), written_rule(F.col("host"), F.col("path"), written).alias("written"))
    rules = mine_rules(known.select("tokens", "written.verdict"), min_support, min_confidence)
    # Only pages without a written rule look into the index of mined ones; each row has a number of its own to meet its findings again.
    numbered = known.select(F.monotonically_increasing_id().alias("row"), F.struct("page", "host", "path", "written").alias("known"), "tokens")
    asked = numbered.select("*", F.explode_outer(F.when(F.isnull("known.written"), F.col("tokens"))).alias("token"))
    index = rules.select("token", F.struct(F.col("confidence"), F.col("support"), F.col("tokens"), F.col("verdict")).alias("mined"))
    found = asked.join(F.broadcast(index), "token", "left")
    fits = F.size(F.array_except("mined.tokens", "tokens")) == 0
    order = F.struct(-F.col("mined.confidence"), -F.col("mined.support"), F.col("mined.tokens"), F.col("mined.verdict").alias("verdict"))
    best = found.groupBy("row").agg(F.first("known").alias("known"), F.min(F.when(fits, order)).alias("best"))
    verdict = F.coalesce("known.written.verdict", "best.verdict", F.lit(DEFAULT))
    return best.select(*[F.col("known.page").getField(c).alias(c) for c in split.schema["page"].dataType.names], "known.host", "known.path", "known.written.rule", verdict.alias("verdict"), F.array_join("best.tokens", " ").alias("reason"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")).drop("url")
