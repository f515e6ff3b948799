"""URL filters that also reach a blocked page's aliases.

Rules block or allow a host with its subdomains, under a path; the longest rule
that fits decides.  For the other URLs, pages that are one and the same are
joined by redirects and canonical links in their HTML; pages whose queries differ
are different ones.  Rules see no queries, and what they say of an address holds
for all that equal it without scheme, mobile or www host, file ending, query and
fragment.  A group is allowed if a rule allows any of its addresses, else
blocked if a rule blocks one, else allowed.

Everything is DataFrame operations.  A null URL, or one without ``://``, has an
empty host and path, fits no rule and has no aliases.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksight.llm.components import connected_components
from tracksight.session import Scratch

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


def host(url: str) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def query(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS + r"(\?[^#]*)?", 3), F.lit(""))


def resolved(target: Column) -> Column:
    """The address that a link on the page of columns ``host`` and ``path`` leads to, as ``//host/path?query``; null if none."""
    link = F.regexp_replace(F.regexp_replace(target, "&amp;", "&"), "(?s)#.*$", "")
    here = F.concat(F.lit("//"), "host")
    folder = F.concat(F.lit("/"), F.regexp_replace(F.regexp_replace("path", "(?s)[^/]*$", ""), "^/", ""))
    whole = (F.when(link == "", None)
             .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.regexp_replace(link, "^[^:]*:", ""))
             .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
             .when(link.startswith("//"), link)
             .when(link.startswith("/"), F.concat(here, link))
             .when(link.startswith("?"), F.concat(here, "path", link))
             .otherwise(F.concat(here, folder, link)))
    parts = F.split(F.regexp_replace(F.regexp_extract(whole, r"(?s)^//[^/?]*([^?]*)", 1), r"/(\.\.?)$", "/$1/"), "/")
    kept = F.aggregate(parts, F.lit([]).cast("array<string>"), lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.array_append(done, part)))
    return F.concat(F.regexp_extract(whole, r"(?s)^//[^/?]*", 0), F.array_join(kept, "/"), F.regexp_extract(whole, r"(?s)\?.*$", 0))


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith("." + rule.host) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def plain() -> Column:
    """The address of columns ``host`` and ``path`` without mobile or www host and file ending."""
    return F.concat(F.regexp_replace("host", r"^(www|m)\.", ""), F.regexp_replace("path", r"(/|/index)?(\.html?)?$", ""))


def links(pages: DataFrame) -> DataFrame:
    """``a, b, host, path``: pages (plain address and query) that lead to each other, and the address of ``b``."""
    linked = pages.where("html is not null and node != ''").select("node", "host", "path", F.explode(
        F.array(*(F.regexp_extract("html", p, 1) for p in (CANONICAL, REDIRECT)))).alias("target"))
    targets = linked.select(F.col("node").alias("a"), F.concat(F.lit("x:"), resolved(F.col("target"))).alias("target")).where("target is not null")
    return targets.select("a", host("target").alias("host"), path("target").alias("path"), query("target").alias("query")).select(
        "a", F.concat(plain(), "query").alias("b"), "host", "path")


def judge(pages: DataFrame, rules: list[Rule], scratch: Scratch) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page."""
    judged = (pages.select("page_id", host("url").alias("host"), path("url").alias("path"), query("url").alias("query"), "html")
              .withColumn("plain", plain()).withColumn("node", F.concat("plain", "query")))
    linked = scratch.save(links(judged)).df
    addresses = judged.select("plain", "host", "path").unionByName(linked.select(plain().alias("plain"), "host", "path")).where("plain != ''")
    own_plain = addresses.select("plain", F.substring_index("plain", "/", 1).alias("host"), F.regexp_extract("plain", "(?s)^[^/]*(.*)$", 1).alias("path"))
    by_address = addresses.unionByName(own_plain).withColumn("verdict", matching_rule(rules)["verdict"]).groupBy("plain").agg(
        F.min("verdict").alias("same")).where("same is not null")
    groups = connected_components(linked.where("a != b").select("a", "b").distinct(), scratch)
    decided = groups.withColumn("plain", F.substring_index("node", "?", 1)).join(by_address, "plain").groupBy("component").agg(
        F.min("same").alias("inherited"))
    inherited = groups.join(decided, "component").select("node", "inherited")
    own = judged.select("page_id", "host", "path", "plain", "node", matching_rule(rules).alias("found"))
    return own.join(inherited, "node", "left").join(by_address, "plain", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "inherited", "same", F.lit("allow")).alias("verdict"))
