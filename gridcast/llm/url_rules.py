"""Allow and block decisions for web pages, shared by pages that are the same behind redirects."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.staging import read


class Rule(NamedTuple):
    """A decision for a host, its subdomains and all paths that begin with ``path``."""

    host: str
    path: str
    action: str


DEFAULT_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Query parameters that say where a visitor came from, not which page is meant.
TRACKING_PARAMETERS = ("utm_[a-z]+", "ref", "fbclid", "gclid")


def host_of(url: Column) -> Column:
    """The host in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for addresses that serve the same page.

    Scheme, fragment, tracking parameters, a ``www.`` or ``m.`` in front of the host, and an
    ``.html`` or slash at the end of a longer path don't count.  Null without ``://``.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^({'|'.join(TRACKING_PARAMETERS)})(=|$)")), "&")
    path = F.regexp_replace(path_of(url), r"(\.html?|(?<=.)/)$", "")
    place = F.concat(F.lit("http://"), F.regexp_replace(host_of(url), r"^(www|m)\.", ""), F.when(path == "", "/").otherwise(path))
    return F.when(url.contains("://"), F.concat(place, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def absolute_url(target: Column, base: Column) -> Column:
    """``target`` as a browser reads it on the page ``base``; null if it is empty or ``base`` has no ``://``."""
    own, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_replace(path_of(base), r"^/|[^/]*$", ""))
    path = F.when(own.startswith("/"), own).when(own == "", path_of(base)).otherwise(F.concat(folder, own))

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    plain = F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")
    completed = (
        F.when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("#"), base)
        .otherwise(F.concat(F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1), plain, rest))
    )
    return F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target).when((target != "") & base.contains("://"), completed)


def page_links(pages: DataFrame) -> DataFrame:
    """``a``, ``b``: each page's address with its canonical spelling, declared canonical link and instant redirect."""
    html, url = F.col("html"), F.col("url")
    tag = F.regexp_extract(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    declared = F.when(html.contains("canonical"), F.regexp_extract(tag, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    moved = F.when(html.contains("efresh") | html.contains("EFRESH"), F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    targets = F.array(canonical_url(url), *(canonical_url(absolute_url(t, url)) for t in (declared, moved)))
    return pages.select(url.alias("a"), F.explode(targets).alias("b")).where("a is not null and b is not null")


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``).

    The longest rule that fits the address decides.  Where none fits, the page shares the fate of
    its aliases, the addresses that ``links`` (``a``, ``b``) connect to it: allowed if a rule allows
    one of them, else blocked if a rule blocks one, else allowed.  A page without an address is
    allowed.  Repeated rows are judged alike, each on its own.

    ``rules`` is a configuration list that becomes part of the plan, so a few thousand at most.
    """
    host, path = F.col("host"), F.col("path")
    fits = [(r, ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)) for r in sorted(rules, key=lambda r: -len(r.host + r.path))]

    def first(value):
        chosen = F.lit(None).cast("string")
        for rule, fit in reversed(fits):
            chosen = F.when(fit, F.lit(value(rule))).otherwise(chosen)
        return chosen

    def ruled(df: DataFrame) -> DataFrame:
        df = df.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
        return df.withColumns({"rule": first(lambda r: r.host + r.path), "action": first(lambda r: r.action)})

    aliases = connected_components(links)
    actions = ruled(aliases.select(F.explode(F.array("node", "component")).alias("url"), "component").distinct())
    fate = actions.groupBy("component").agg(F.max(F.col("action") == "allow").alias("allowed"), F.max(F.col("action") == "block").alias("blocked"))
    shared = fate.where("blocked and not coalesce(allowed, false)").select("component")
    blocked = aliases.join(shared, "component", "left_semi").select(F.col("node").alias("url")).union(shared.select(F.col("component").alias("url")))
    judged = ruled(pages.select("page_id", "url"))
    known = judged.where("rule is not null").select("page_id", "host", "path", "rule", F.col("action").alias("verdict"))
    rest = judged.where("rule is null").join(blocked.distinct().withColumn("doomed", F.lit(True)), "url", "left")
    return known.union(rest.select("page_id", "host", "path", "rule", F.when(F.col("doomed"), "block").otherwise("allow")))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page of the crawl by :data:`DEFAULT_RULES` and the links that the pages declare."""
    pages = read(spark, folder, "pages")
    return judge(pages, page_links(pages))
