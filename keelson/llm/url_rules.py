"""Block and allow decisions for urls, carried over to their aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
# Query parameters that say how a visitor came, not which page is shown.
TRACKING = r"(?i)(?<=[?&])(utm_\w+|ref|fbclid|gclid)=[^&]*&?"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without it."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_form(url: Column) -> Column:
    """The url a page redirects to by common custom: https, no fragment, no tracking parameters, no final slash."""
    bare = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), TRACKING, "")
    query = F.regexp_extract(bare, r"(?s)(\?.+?)&*$", 1)
    return F.concat(F.lit("https://"), host_of(bare), F.regexp_replace(path_of(bare), "/+$", ""), query)


def declared_target(url: Column, html: Column) -> Column:
    """The canonical link or else the redirect that a page declares, made absolute; null without one."""
    found = F.coalesce(*[F.nullif(F.regexp_extract(html, pattern, 1), F.lit("")) for pattern in (CANONICAL, REFRESH)])
    root = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(?:[^?#]*/)?", 0)
    return (
        F.when(found.contains("://"), found)
        .when(found.startswith("//"), F.concat(F.lit("https:"), found))
        .when(found.startswith("/"), F.concat(root, found))
        .otherwise(F.concat(F.regexp_replace(folder, "/$", ""), F.lit("/"), found))
    )


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null.

    A rule (verdict, host, path) fits its host and all subdomains where the url's
    path begins with the rule's. Of rules of one length the first wins.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])) if rules else ():
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        out = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url",
    html_col: str | None = "html", redirects: DataFrame | None = None,
) -> DataFrame:
    """Allow or block every page, by its own url's rule or else by those of its aliases.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (host and path of the rule that fits the
    url, or null) and ``verdict``. Urls are aliases when links join them: a
    redirect (columns ``source`` and ``target`` of ``redirects``), the canonical link or
    refresh that a page declares in its HTML, or the plain form that urls of one
    page share, the ends of redirects and declared links included. Where no rule fits a url, any alias that a rule allows
    lets it through, else any that a rule blocks stops it, else it is allowed.

    Components of the alias graph come from ``connected_components``; an alias
    that no page has (the target of a redirect) counts by its url as well. A null
    url, or one without ``://``, has an empty host and path, fits no rule, has no
    alias and is allowed. Repeated urls and ids are judged alike, each row for itself.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col), url.alias("_url"), host_of(url).alias("host"), path_of(url).alias("path"))
    real = pages.where(url.contains("://"))
    links = real.select(url.alias("a"), plain_form(url).alias("b"))
    moved = []
    if html_col:
        moved.append(real.select(url.alias("a"), declared_target(url, F.col(html_col)).alias("b")))
    if redirects is not None:
        moved.append(redirects.select(F.col("source").alias("a"), F.col("target").alias("b")))
    for ends in moved:
        # Written once: links are used three times, and finding them in HTML is the dear part.
        ends = written(ends.where("a is not null and b is not null"), "links")
        links = links.union(ends)
        for end in ("a", "b"):
            links = links.union(ends.where(F.col(end).contains("://")).select(end, plain_form(F.col(end))))
    aliases = written(connected_components(links, "a", "b"), "aliases")
    ruled = aliases.withColumn("r", matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"])
    # 'allow' comes before 'block', so the least verdict is the one that takes precedence.
    decided = ruled.groupBy("component").agg(F.min("r").alias("_carried")).where("_carried is not null")
    carried = aliases.join(decided, "component").select(F.col("node").alias("_node"), "_carried")
    own = matching_rule(F.col("host"), F.col("path"), rules)
    judged = rows.withColumn("_own", own).join(carried, F.col("_url") == F.col("_node"), "left")
    verdict = F.coalesce("_own.verdict", "_carried", F.lit("allow"))
    return judged.select(id_col, "host", "path", F.col("_own.rule").alias("rule"), verdict.alias("verdict"))
