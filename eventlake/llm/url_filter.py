"""Judging page addresses by host and path rules that also reach their aliases.

Redirects and canonical links say that two addresses lead to one page. The
addresses that such links connect form a group; a block decision on one of them
holds for all that no rule names, unless a rule allows one of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import lowered
from eventlake.llm.components import connected_components

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\bcontent\s*=\s*[\"'][^\"'>]*?\burl\s*=\s*([^\"'\s>]+)"
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*(?:&|$)"


def host(url: Column) -> Column:
    """The host of an address, A to Z lower-cased; empty when null or without ``://``."""
    return lowered(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")))


def path(url: Column) -> Column:
    """The path of an address, up to ``?``, ``#`` or the end; empty when null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address without scheme, fragment, tracking parameters and a final slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 0), _TRACKING, "")
    return F.concat(F.lit("http://"), host(url), F.regexp_replace(path(url), "/$", ""), F.regexp_replace(query, r"[?&]$", ""))


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.substring(path, 2, 1 << 30), "/")
    taken = F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    end = F.when(path.rlike(r"/\.\.?$") & (F.size(taken) > 0), "/").otherwise("")
    return F.concat(F.lit("/"), F.array_join(taken, "/"), end)


def resolved(target: Column, url: Column) -> Column:
    """The address that a link to ``target`` leads to from the page at ``url``; empty stays empty."""
    scheme, origin = F.regexp_extract(url, r"(?s)^(.*?:)//", 1), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    own, query = path(url), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    steps, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.when(own == "", "/").otherwise(F.regexp_extract(own, r"(?s)^.*/", 0))
    return (
        F.when((target == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("#"), F.concat(origin, own, query, target))
        .when(target.startswith("?"), F.concat(origin, own, target))
        .when(target.startswith("/"), F.concat(origin, _without_dots(steps), rest))
        .otherwise(F.concat(origin, _without_dots(F.concat(folder, steps)), rest))
    )


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source, target``: canonical links and refresh redirects found in pages, and each page's plain address.

    Relative targets are resolved against the page's own address.
    """
    declared = (resolved(F.regexp_extract(html, pattern, 1), F.col(url)) for pattern in (_CANONICAL, _REFRESH))
    found = F.array(*declared, plain_address(F.col(url)))
    links = pages.where(F.col(url).contains("://")).select(F.col(url).alias("source"), F.explode(found).alias("target"))
    return links.where("target <> '' and target <> source and contains(target, '://')")


def rule_for(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, action`` for the distinct ``url`` of ``addresses`` that a rule fits.

    A rule's ``host`` fits the host and all its subdomains, its ``path`` every path
    that starts with it. The longest rule wins, ``allow`` before ``block``. The
    join is on the parts of a host, so long rule lists are fine.
    """
    parts = F.split(host(F.col("url")), r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    tried = addresses.select("url").distinct().select("url", path(F.col("url")).alias("_path"), F.explode(tails).alias("_host"))
    named = rules.select(lowered(F.col("host")).alias("_host"), F.col("path").alias("_start"), "action").dropna()
    fits = tried.join(named, "_host").where(F.col("_path").startswith(F.col("_start")))
    rule = F.concat("_host", "_start")
    best = F.max_by(F.struct(rule.alias("rule"), "action"), F.struct(F.length(rule), F.col("action") == "allow"))
    return fits.groupBy("url").agg(best.alias("_best")).select("url", "_best.rule", "_best.action")


def judged(pages: DataFrame, rules: DataFrame, links: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    ``rules`` has ``host, path, action`` (``allow`` or ``block``), ``links`` has
    ``source, target`` addresses that lead to one page; targets need not be
    pages. The rule of an address itself always decides. Without one, the page
    takes its group's verdict: ``allow`` if a rule allows any address of the group,
    else ``block`` if one is blocked, else ``allow``.

    Null addresses, and those without ``://``, have an empty host and path and are
    allowed. Repeated rows are judged alike. Empty rules or links are fine.
    """
    named = rule_for(pages.select(F.col(url).alias("url")).union(links.select("source")).union(links.select("target")), rules)
    groups = connected_components(links, "source", "target")
    roots = named.join(groups, F.col("url") == F.col("node"), "left").select(F.coalesce("component", "url").alias("group"), "action")
    verdicts = roots.groupBy("group").agg(F.min("action").alias("group_action"))  # "allow" sorts before "block"
    members = groups.select("node", F.col("component").alias("group")).unionByName(groups.select(F.col("component").alias("node"), F.col("component").alias("group")).distinct())
    inherited = members.join(verdicts.hint("rebalance"), "group").select("node", "group_action")

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("_url"))
    own = named.select(F.col("url").alias("_named"), "rule", "action").hint("rebalance")
    rows = rows.join(own, F.col("_url") == F.col("_named"), "left").join(inherited.hint("rebalance"), F.col("_url") == F.col("node"), "left")
    verdict = F.coalesce("action", "group_action", F.lit("allow"))
    return rows.select("page_id", host(F.col("_url")).alias("host"), path(F.col("_url")).alias("path"), "rule", verdict.alias("verdict"))
