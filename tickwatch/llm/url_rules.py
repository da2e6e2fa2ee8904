"""Judge web addresses by allow and block rules, and carry verdicts over to aliases.

A rule is a host with a path prefix; it fits the host and its subdomains, and
the longest fitting rule decides. An address without a rule takes the verdict
of its aliases: addresses joined by redirects and canonical links form one
component. An allowed member allows the component, else a blocked member
blocks it, and without either it is allowed. All steps are joins and
aggregations.

Defined cases: an address that is null or has no ``://`` has an empty host and
path, fits no rule, has no aliases and is allowed; repeated pages are judged
once each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.components import components
from tickwatch.llm.tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"


def _part(url: Column, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, number), F.lit(""))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path."""
    return F.translate(_part(url, 1), UPPER, LOWER), _part(url, 2)


def address(url: Column) -> Column:
    """What names a page: host, path and query, without the scheme and the fragment. Null if there is no host."""
    host, path = url_parts(url)
    return F.when(host != "", F.concat(host, path, _part(url, 3)))


def _without_dots(path: Column) -> Column:
    """A path without its ``.`` and ``..`` segments."""
    parts = F.split(path, "/")
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(
        part == ".", done).otherwise(F.concat(done, F.array(part))))
    return F.concat(F.array_join(kept, "/"), F.when(F.element_at(parts, -1).isin(".", ".."), "/").otherwise(""))


def resolved(target: Column, base: Column) -> Column:
    """The url that ``target`` means on the page ``base``: relative targets are completed from the page's url."""
    origin = F.concat(F.lit("http://"), _part(base, 1))
    path, query = F.regexp_extract(target, r"(?s)^([^?#]*)(.*)$", 1), F.regexp_extract(target, r"(?s)^([^?#]*)(.*)$", 2)
    folder = F.concat(F.lit("/"), F.regexp_replace(_part(base, 2), r"(?s)^/|[^/]*$", ""))
    return F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target).when(
        target.startswith("//"), F.concat(F.lit("http:"), target)).when(
        _part(base, 1) == "", F.lit(None)).when(
        path == "", F.concat(origin, _part(base, 2), F.when(query.startswith("?"), query).otherwise(_part(base, 3)))).otherwise(
        F.concat(origin, _without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))), query))


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and immediate redirects that pages declare: ``a`` (the page) and ``b`` (its target), as addresses."""
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\s[^>]*>"), F.lit(0))
    # A page may name another url than its own for its relative targets.
    base = F.regexp_extract("html", r"(?is)<base\s(?:[^>]*\s)?href\s*=\s*[\"']?([^\"'\s>]+)", 1)
    tag = pages.select("url", resolved(base, F.col("url")).alias("base"), F.explode(tags).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?is)\srel\s*=\s*[\"']?canonical\b"),
                       F.regexp_extract("tag", r"(?is)\shref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    refresh = F.when(F.col("tag").rlike(r"(?is)\shttp-equiv\s*=\s*[\"']?refresh\b"),
                     F.regexp_extract("tag", r"(?is)url\s*=\s*[\"']?([^\"'\s>]+)", 1))
    target = resolved(F.coalesce(canonical, refresh), F.col("base"))
    return tag.select(address(F.col("url")).alias("a"), address(target).alias("b")).where(
        "a is not null and b is not null")


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``host, path``: adds ``rule`` and ``action``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. Every address meets
    only the rules of its own host and of the domains above it. Of equal
    rules with different actions, allow wins.
    """
    pairs = addresses.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = rules.select(F.col("host").alias("domain"), F.col("path").alias("prefix"), "action")
    order = F.struct(F.length("domain") + F.length("prefix"), F.col("action") == "allow")
    return pairs.withColumn("domain", F.explode(above)).join(rule, "domain").where(
        F.expr("startswith(path, prefix)")).groupBy("host", "path").agg(
        F.max_by(F.concat("domain", "prefix"), order).alias("rule"), F.max_by("action", order).alias("action"))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """For every page: ``page_id, url, host, path, rule, verdict``.

    ``redirects`` may add links seen while crawling, as urls in ``source`` and ``target``; a target may be relative.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionAll(redirects.select(
            address(F.col("source")), address(resolved(F.col("target"), F.col("source")))))
    alias = saved(components(links), "aliases")
    host, path = url_parts(F.concat(F.lit("://"), F.col("node")))
    named = alias.select("component", host.alias("host"), path.alias("path"))
    parts = url_parts(F.col("url"))
    judged = pages.select("page_id", "url", parts[0].alias("host"), parts[1].alias("path"), address(F.col("url")).alias("node"))
    fitting = fitting_rules(judged.select("host", "path").unionAll(named.select("host", "path")), rules)
    # "allow" is the smaller word, so the minimum gives allowed members precedence.
    inherited = named.join(fitting, ["host", "path"]).groupBy("component").agg(F.min("action").alias("inherited"))
    inherited = alias.join(inherited, "component").select("node", "inherited")
    return judged.join(fitting, ["host", "path"], "left").join(inherited, "node", "left").select(
        "page_id", "url", "host", "path", "rule",
        F.coalesce("action", "inherited", F.lit("allow")).alias("verdict"))
