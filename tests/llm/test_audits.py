"""Infilling, filter audits and URL rules against plain versions; texts, labels and URLs are made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm.filter_audit import audit_orders, failing_filters, lattice_edges
from quoteflow.llm.infilling import WideCharacters, fill_in_middle, restore_text
from quoteflow.llm.url_rules import judge_urls, mine_rules

TEXTS = [None, "", "\n", "\n\n", "a", "a\nb", "a\nb\n", "Été 日本\n🙂🙂 x\r\n\nlast é", "holds <S> itself\nand more", "<\nP>\n<P\n>\n", "é", "word🙂\n" * 4000, "no break " * 3000]


def arranged(key, text, unit):
    text = text or ""
    units = list(text) if unit == "characters" else re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return "plain", len(units), None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h4 % 100 < 50 else "psm"
    return form, len(units), len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["lines", "characters"])
def test_texts_are_cut_and_restored(spark, unit):
    rows = [(i, t, "clash", "clash") for i in range(0, 60, 20) for i, t in enumerate(TEXTS, i)] + [(None, "a\nb", "x", "x")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string, `out.put` string"), unit=unit)
    got = made.select("doc_id", "text", "form", "units", "prefix_chars", "middle_chars", "output", restore_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, t, *arranged("" if i is None else i, t, unit), t or "") for i, t, *_ in rows), key=str)
    assert "out.put" in made.columns and {r["form"] for r in got} == {"plain", "spm", "psm"}


def test_infilling_of_a_share_and_of_nothing(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    assert 40 < fill_in_middle(docs, share=20).where("form <> 'plain'").count() < 130
    assert fill_in_middle(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        fill_in_middle(docs, unit="bytes")


def test_positions_convert_both_ways():
    text = "aé日🙂b" * 50
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    offsets = np.array([len(text[:i].encode()) for i in chars])
    assert (wide.bytes(chars) == offsets).all() and (wide.chars(offsets) == chars).all()


def test_every_order_is_one_path():
    edges = list(lattice_edges(4))
    assert len(edges) == 32 and all(sum(n for s, _, n in edges if s.bit_count() == k) == 24 for k in range(4))


LONG = " ".join(f"w{i}" for i in range(120))
DOCS = [
    *((i, LONG, "en") for i in (3, 1, 7, 7)), (2, None, "en"), (4, "", None), (5, "SHOUTING ALL day", "de"), (6, "a a a a #", "de"),
    (8, LONG + " &", "de"), (9, LONG.upper(), ""), (10, "w " * 9000, "en"), (None, LONG, "en"), (None, None, None), (11, "\u00a0 tab\tand\x0bmore", "en"),
]
LABELS = [(1, 1, 0), (3, 1, 1), (3, 0, 0), (5, 0, 1), (6, None, 1), (7, 1, None), (None, 1, 1), (99, 1, 1)]


def failures(rows):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)}
        fails |= {"D": bool(re.search("[#$%&*|]", text)), "E": i is not None and first[text] < i}
        marks = [(q == 1, t == 1) for d, q, t in LABELS if d == i and i is not None]
        yield lang or "", frozenset(f for f in fails if fails[f]), any(q for q, _ in marks), any(t for _, t in marks)


def test_removals_in_every_order(spark):
    docs = spark.createDataFrame([(*d, "clash", "clash") for d in DOCS], "doc_id long, text string, lang string, part string, good string")
    labels = spark.createDataFrame([(*row, "clash") for row in LABELS], "doc_id long, quality int, toxic int, text string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_orders(failing_filters(docs, labels), "ABCDE").collect()}
    expected, shares = {}, Counter()
    known = list(failures(DOCS))
    for part in {k[0] for k in known}:
        for order in permutations("ABCDE"):
            left = [k for k in known if k[0] == part]
            for step, f in enumerate(order):
                out = [k for k in left if f in k[1]]
                left = [k for k in left if f not in k[1]]
                failing = [k for k in known if k[0] == part and f in k[1]]
                shares[part, f] += len(out)
                expected[part, "".join(order), step + 1] = (len(left), len(out), len(failing) - len(out), sum(len(k[1]) == 1 for k in failing), sum(k[2] for k in out), sum(k[3] for k in out))
    assert got == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert audit_orders(failing_filters(docs.limit(0), labels), "ABCDE").collect() == []


def test_written_rules_decide_before_mined_ones(spark):
    # "a.net" has no path that a written rule could fit; the mined rule on its top level blocks it.
    urls = {
        "http://A.Net/x": ("a.net", "/x", "net/", "block"), "http://net/": ("net", "/", "net/", "block"), "http://a.net": ("a.net", "", None, "block"),
        "x://m.example.NET/en/1?q#f": ("m.example.net", "/en/1", "example.net/en/", "allow"), "x://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://example.com/de/?u=x://b.net/": ("example.com", "/de/", "example.com/de/", "block"), "x://É.org/fr/#a/b": ("É.org", "/fr/", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://" + "a." * 5000 + "com/" + "b/" * 5000: ("a." * 5000 + "com", "/" + "b/" * 5000, None, "allow"),
    }
    rows = [(i % 3 or None, url, "clash") for i, url in enumerate(urls)] * 2
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), min_support=0.2).collect()
    assert sorted(((r["page_id"], r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in got), key=str) == sorted(((i, u, *urls[u]) for i, u, _ in rows), key=str)
    assert judge_urls(spark.createDataFrame([], "url string")).collect() == []


def test_mined_rules_equal_a_plain_count(spark):
    rng = np.random.default_rng(3)
    pages = [([f"{n}={rng.integers(3)}" for n in "abc"], str(rng.choice(["allow", "block"], p=[0.2, 0.8])) if rng.random() < 0.7 else None) for _ in range(300)]
    pages += [(["a=0", "b=0"], "allow")] * 60
    seen, judged = Counter(), defaultdict(Counter)
    for tokens, verdict in pages:
        for size in range(1, 4):
            for some in combinations(tokens, size):
                seen[some] += 1
                judged[some][verdict] += 1
    expected = {(some, v, n) for some, counts in judged.items() for v, n in counts.items() if v and n >= 0.02 * len(pages) and n / seen[some] >= 0.6}
    rules = mine_rules(spark.createDataFrame(pages, "tokens array<string>, verdict string"), 0.02, 0.6).collect()
    assert {(tuple(r["tokens"]), r["verdict"], r["support"]) for r in rules} == expected and len(rules) == len(expected) > 5
    assert all(r["token"] in r["tokens"] for r in rules)


def test_mined_rules_reach_pages_without_a_written_one(spark):
    urls = [f"http://h{i}.net/de/{i}" for i in range(40)] + [f"http://h{i}.com/{lang}/{i}" for i in range(20) for lang in ("de", "en")]
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), min_support=0.05).where("rule is null").collect()
    assert {(r["path"][:4], r["verdict"], r["reason"]) for r in got} == {("/de/", "block", "folder=de"), ("/en/", "allow", None)}
