"""Allow and block decisions for addresses, carried over redirects and canonical links.

Host and path rules judge an address first, the longest fitting rule winning.
Addresses that no rule fits take the decision of their aliases: pages joined
by redirects, canonical links or an address that differs only in its query and
fragment form one component.  A component with an explicitly allowed address
is allowed, one with only blocked addresses is blocked, any other allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartvec.llm.common import stored
from cartvec.llm.components import components

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The part from the host's end up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the rules ``(verdict, host, path)`` that fits, as ``(verdict, rule)``; null if none does.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    out = None
    for verdict, at, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0])):
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(start)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(at + start).alias("rule"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out if out is not None else F.lit(None).cast("struct<verdict:string,rule:string>")


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges ``(a, b)`` between addresses that stand for one page."""
    url = F.col(url_col)
    bare = F.concat(F.regexp_extract(url, r"(?s)^(.*?://)", 1), host_of(url), path_of(url))

    def target(pattern: str) -> Column:
        to = F.regexp_extract(html_col, pattern, 1)
        rooted = F.concat(F.regexp_extract(url, r"(?s)^(.*?://)", 1), host_of(url), to)
        return F.when(to.rlike("^[a-zA-Z]+://"), to).when(to.startswith("/"), rooted)

    ends = F.array(bare, target(CANONICAL), target(REFRESH))
    return pages.where(url.contains("://")).select(url.alias("a"), F.explode(ends).alias("b")).where("b is not null and a != b")


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row.

    Null addresses and those without ``://`` have an empty host and path, fit
    no rule and have no aliases; they are allowed.  Repeated rows stay.
    """
    url = F.col(url_col)
    links = stored(alias_links(pages, url_col, html_col), "alias-links")
    groups = stored(components(links), "alias-groups")
    decision = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    inherited = groups.withColumn("own", decision).groupBy("component").agg(F.min("own").alias("inherited")).where("inherited is not null")
    by_url = stored(groups.join(inherited, "component").select("node", "inherited"), "alias-verdicts")
    rows = pages.select(F.col(id_col).alias("page_id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = rows.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)).join(by_url, F.col("url") == F.col("node"), "left")
    verdict = F.coalesce(F.col("own.verdict"), "inherited", F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))
