"""Judge URLs by host and path rules, and carry decisions over redirects and canonical links.

Pages that redirect to each other or name the same canonical address are one resource. A URL that no rule
fits takes the decision of its resource: blocked if one of its addresses is blocked, unless another is
explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: The address in a canonical link and in a redirect, each in either order of attributes.
LINKS = (r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
         r"""(?i)<link\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)["']?[^>]*\brel\s*=\s*["']?canonical\b""",
         r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
         r"""(?i)<meta\b[^>]*\burl\s*=\s*["']?([^"'\s>]+)[^>]*\bhttp-equiv\s*=\s*["']?refresh\b""")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """The URL without scheme and fragment, by which links name a page; null without a host."""
    query = F.regexp_extract(url, r"(?s)^[^#?]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), path_of(url), query))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to ``allow`` or ``block``) that fits a URL, else null.

    A rule fits its host and all subdomains if the URL's path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def resolved(target: Column, source: Column) -> Column:
    """The URL that a link's ``target`` means on the page ``source``; null for a relative one on a page without a host."""
    site = F.regexp_extract(source, r"(?s)^(.*?://[^/?#]*)", 1)
    own, path = path_of(source), F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    folder = F.when(own == "", F.lit("/")).otherwise(F.regexp_extract(own, r"(?s)^(.*/)", 1))
    full = F.when(path == "", own).when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    # A last . or .. names a folder.
    parts = F.split(F.regexp_replace(full, r"(/\.\.?)$", "$1/"), "/")
    step = lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(
        part == ".", done).otherwise(F.concat(done, F.array(part)))
    plain = F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")
    return F.when(target.startswith("//"), F.concat(F.lit("http:"), target)).when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target).when(
        site != "", F.concat(site, plain, F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)))


def links_in_pages(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``source`` and ``target`` URLs of the canonical links and redirects in the pages' markup."""
    targets = F.array(*[F.regexp_extract(F.col(page), pattern, 1) for pattern in LINKS])
    found = pages.select(F.col(url).alias("source"), F.explode(F.array_distinct(targets)).alias("target"))
    found = found.where("target <> '' and not startswith(target, '#')")
    # Resolved after the filter, as few pages hold a link.
    return found.select("source", resolved(F.regexp_replace("target", "&amp;", "&"), F.col("source")).alias("target"))


def judge_urls(urls: DataFrame, links: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row of ``urls``.

    ``links`` has URLs ``source`` and ``target`` of redirects and canonical links; either may lie outside ``urls``. A
    fitting rule decides; otherwise the resource does, and a URL about which nothing is known is allowed.
    Columns of ``urls`` with those four names are replaced.
    """
    judged = urls.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    decision = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decision = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decision)

    edges = links.select(address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b"))
    members = connected_components(edges)
    # An address is host, path and query, so rules apply to it as to a URL.
    as_url = F.concat(F.lit("http://"), F.col("node"))
    own = members.withColumn("rule", fitting_rule(host_of(as_url), path_of(as_url), rules)).withColumn("_own", decision)
    resources = own.groupBy("component").agg(F.max(F.col("_own") == "allow").alias("_allowed"), F.max(F.col("_own") == "block").alias("_blocked"))
    inherited = members.join(resources.where("_blocked and not _allowed"), "component").select(F.col("node").alias("_address"), F.lit("block").alias("_inherited"))
    return (judged.withColumn("_address", address_of(F.col(url))).join(inherited, "_address", "left")
            .withColumn("verdict", F.coalesce(decision, "_inherited", F.lit("allow"))).drop("_address", "_inherited"))
