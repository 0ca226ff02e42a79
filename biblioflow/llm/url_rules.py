"""Allow and block decisions for URLs that spread to their aliases.

Pages name aliases: a canonical link says which address a page really has,
an immediate refresh sends readers on. URLs tied by such links are one site's
content under several addresses, so a block found by rule for one of them
holds for all, unless a rule allows one of them by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.llm.components import connected_components

_CANONICAL_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """From behind the first ``://`` to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From behind the host to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path prefix) that fits, as a struct.

    A rule fits its host and all subdomains. Null if none fits. Of equally
    long rules an allowing one wins.
    """
    fits = []
    for verdict, own, prefix in rules:
        at_host = (host == own) | host.endswith("." + own)
        rule = F.struct(F.lit(len(own + prefix)).alias("length"), F.lit(verdict == "allow").alias("allows"),
                        F.lit(own + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(at_host & path.startswith(prefix), rule))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,allows:boolean,rule:string,verdict:string>")


def resolved_url(target: Column, url: Column) -> Column:
    """The address that the link ``target`` means on the page ``url``.

    Null if the target is empty or of a kind without ``://``, such as
    ``mailto:``, or if it is relative and the page has no full address.
    """
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url_path(url), r"(?s)^.*/", 0)
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    path = F.when(path.startswith("/"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    steps = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done)
                        .when(step == "..", up(done)).otherwise(F.concat(done, F.array(step))))
    behind = F.regexp_extract(target, r"(?s)[?#].*$", 0)
    return (F.when(target == "", None).when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), None)
            .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^.*?:", 0), target))
            .when(target.startswith("?"), F.concat(F.regexp_extract(url, r"(?s)^[^?#]*", 0), target))
            .when(target.startswith("#"), F.concat(F.regexp_extract(url, r"(?s)^[^#]*", 0), target))
            .otherwise(F.concat(site, F.array_join(steps, "/"), behind)))


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): each page's url and the full one it names as canonical or redirects to."""
    target = lambda tag, url: F.regexp_extract(F.regexp_extract("html", tag, 0), url, 1)
    named = F.explode(F.array(target(_CANONICAL_TAG, _HREF), target(_REFRESH_TAG, _REFRESH_URL)))
    links = pages.where("html ilike '%canonical%' or html ilike '%refresh%'").select(F.col("url").alias("a"), named.alias("b"))
    links = links.where("a is not null and b != ''").withColumn("b", F.replace("b", F.lit("&amp;"), F.lit("&")))
    return links.select("a", resolved_url(F.col("b"), F.col("a")).alias("b")).where("b is not null")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Verdict for each row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule and verdict. A rule that fits the url
    itself decides. Otherwise the url's aliases do: allow if a rule allows one
    of them, else block if a rule blocks one, else allow. ``redirects`` (a, b)
    adds links seen by a crawler. A null url, or one without ``://``, has an
    empty host and path and is allowed. The rules are few and written by hand.
    """
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("a", "b"))
    groups = connected_components(links)
    by_rule = matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)
    judged = groups.withColumn("found", by_rule)
    decided = judged.groupBy("component").agg(F.max("found.allows").alias("allowed"))
    spread = judged.join(decided, "component").select(F.col("node").alias("url"), "allowed")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    own = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    own = own.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).join(spread, "url", "left")
    alias = F.when(F.col("allowed") == F.lit(False), "block").otherwise("allow")
    return own.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", alias).alias("verdict"))
