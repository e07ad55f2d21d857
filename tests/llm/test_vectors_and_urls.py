"""Vector search and url rules on small tables with odd rows, against plain Python."""

from __future__ import annotations

import math
import random
import re

from keelson.llm.url_rules import judge_urls
from keelson.llm.vector_search import top_inner_products


def test_search_matches_brute_force(spark):
    rng = random.Random(2)
    common = [rng.gauss(0, 1) for _ in range(24)]
    rows = [(i, [rng.gauss(0, 1) * (1 + i % 7) for _ in range(24)], "x") for i in range(900)]
    rows += [(i, common, "x") for i in range(900, 1400)]
    rows += [(1400, None, "x"), (1401, [None] * 24, "x"), (1500, [math.nan] * 24, "x"), (1501, [math.inf] + common[1:], "x"), (None, common, "x"), (1502, [3.0], "x"), (1600, [], "x")]
    got = top_inner_products(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"), block_rows=100, query_rows=4, sample=50
    )
    whole = {}
    for r in spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").collect():
        if r.vec_id is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            whole[r.vec_id] = [math.floor(1024 * x) for x in r.embedding]
    want = []
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_search_reaches_every_block(spark):
    """Small Arrow batches make many blocks of few vectors, and one id stands for two queries."""
    rng = random.Random(7)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(8)]) for i in [*range(900), 100]]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scale=1).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = []
    for q, own in rows:
        if q % 100 == 0:
            best = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, v in rows if i != q)[:10]
            want += [(q, rank, i, int(-s)) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_needs_no_more_tasks_for_more_vectors(spark):
    for n in (700, 2800):
        rows = spark.range(n).selectExpr("id AS vec_id", "array(sin(id), cos(id)) AS embedding")
        plan = top_inner_products(rows, block_rows=1)._jdf.queryExecution().toString()
        assert 0 < max(map(int, re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan))) < 150


def test_search_on_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert top_inner_products(spark.createDataFrame([], schema)).count() == 0
    assert top_inner_products(spark.createDataFrame([(100, [1.0])], schema)).count() == 0
    rows = top_inner_products(spark.createDataFrame([(100, [1.0]), (1, [-0.5]), (2, [-0.5])], schema)).collect()
    assert [tuple(r) for r in rows] == [(100, 1, 1, -524288), (100, 2, 2, -524288)]


RULES = [("block", "net", "/"), ("allow", "good.net", "/en/"), ("block", "shop.org", "/")]


def test_rules_and_aliases(spark):
    page = "<html><LINK href='{}' rel=canonical></html>"
    rows = [
        (1, "http://A.Good.NET/en/x?q#f", None, "x"),
        (2, "https://good.net/fr/", None, "x"),
        (3, "http://notgood.com", "", "x"),
        (4, "http://copy.com/a", page.format("https://shop.org/a"), "x"),
        (5, "http://second.com/b", page.format("//copy.com/a"), "x"),
        (6, "http://mixed.com/c", page.format("http://good.net/en/c"), "x"),
        (7, "http://mixed.com/d", '<meta http-equiv="refresh" content="0; url=/c">', "x"),
        (8, None, page.format("https://shop.org/a"), "x"),
        (9, "no scheme", None, "x"),
        (9, "http://net", None, "x"),
        (10, "https://moved.com/e/?utm_source=feed#top", None, "x"),
        (None, "http://shop.org/", None, "x"),
        (11, "https://end.com/x", None, "x"),
        (12, "http://start.com/y/", page.format("http://end.com/x?ref=a"), "x"),
    ]
    redirects = spark.createDataFrame([("https://moved.com/e", "https://shop.org/e"), ("http://mixed.com/c", "https://shop.org/c"), ("http://end.com/x/", "https://shop.org/f"), (None, "x")], "source string, target string")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    got = sorted(map(tuple, judge_urls(pages, RULES, redirects=redirects).collect()), key=str)
    assert got == sorted([
        (1, "a.good.net", "/en/x", "good.net/en/", "allow"),
        (2, "good.net", "/fr/", "net/", "block"),
        (3, "notgood.com", "", None, "allow"),
        (4, "copy.com", "/a", None, "block"),
        (5, "second.com", "/b", None, "block"),
        (6, "mixed.com", "/c", None, "allow"),
        (7, "mixed.com", "/d", None, "allow"),
        (8, "", "", None, "allow"),
        (9, "", "", None, "allow"),
        (9, "net", "", None, "allow"),
        (10, "moved.com", "/e/", None, "block"),
        (None, "shop.org", "/", "shop.org/", "block"),
        (11, "end.com", "/x", None, "block"),
        (12, "start.com", "/y/", None, "block"),
    ], key=str)
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}
