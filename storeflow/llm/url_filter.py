"""Allow and block web pages by address rules that also reach their aliases.

A blocked page often comes back under another address: a mobile host, a
tracking parameter, or a page that redirects to it. Addresses that lead to
the same page are joined into one component, and a decision about one of
them holds for all that no rule names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.components import connected_components
from storeflow.llm.decontamination import LOWER, UPPER
from storeflow.session import checkpointed

#: Decision, host and path of each rule. A rule holds for its host and all subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, group), F.lit(""))


def host_of(url: Column) -> Column:
    """Host in lower case; empty for null and for text without ``://``."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return _part(url, 2)


def alias_of(url: Column) -> Column:
    """What stays of an address when the usual variants are taken off.

    Servers redirect between schemes, ``www.`` and mobile hosts, a trailing
    slash or ``.html``, and ignore tracking parameters and fragments.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m|mobile)\.", "")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", "")
    query = F.regexp_replace(_part(url, 3), r"(?<=[?&])(utm_[^=&]*|ref)=[^&]*(&|$)", "")
    return F.concat(host, path, F.regexp_replace(query, r"[?&]$", ""))


def rule_of(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as a struct with ``size``, ``allow`` and ``name``; of equals the allowing one."""
    fitting = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(
                F.lit(len(name + start)).alias("size"),
                F.lit(verdict == "allow").alias("allow"),
                F.lit(name + start).alias("name"),
            ),
        )
        for verdict, name, start in rules
    ]
    return F.array_max(F.array(*fitting))


def links(pages: DataFrame) -> DataFrame:
    """Pairs of aliases ``a`` and ``b`` joined by a redirect or a canonical link, one for each link in a page."""
    targets = F.concat(*(F.regexp_extract_all("html", F.lit(pattern), 1) for pattern in (CANONICAL, REFRESH)))
    found = pages.select("url", F.explode(targets).alias("_to")).select("url", F.regexp_replace("_to", "(?i)&amp;", "&").alias("_to"))
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    target = (
        F.when(F.col("_to").contains("://"), F.col("_to"))
        .when(F.col("_to").startswith("//"), F.concat(F.lit("http:"), "_to"))
        .when(F.col("_to").startswith("/"), F.concat(site, "_to"))
        .otherwise(F.concat(folder, "_to"))
    )
    return found.select(alias_of(F.col("url")).alias("a"), alias_of(target).alias("b")).where("a != '' and b != ''")


def judge_pages(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A page that a rule fits gets the rule's verdict. The others take that of
    their aliases: allowed if a rule allows one of them, else blocked if a
    rule blocks one, else allowed. Pages without an address have no aliases
    and are allowed. Repeated rows are judged alike.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), alias_of(F.col("url")).alias("_alias"))
    judged = checkpointed(judged.withColumn("_rule", rule_of(F.col("host"), F.col("path"), rules)), "pages-judged")
    groups = checkpointed(connected_components(links(pages)), "aliases")
    decided = judged.where("_rule is not null and _alias != ''").groupBy("_alias").agg(F.max("_rule.allow").alias("_allow"))

    def grouped(table: DataFrame) -> DataFrame:
        return table.join(groups, table["_alias"] == groups["node"], "left").withColumn(
            "_group", F.coalesce("component", "_alias")
        )

    decisions = grouped(decided).groupBy("_group").agg(F.max("_allow").alias("_allow"))
    open_pages = grouped(judged.where("_rule is null")).join(decisions, "_group", "left")
    columns = ["page_id", "host", "path"]
    return judged.where("_rule is not null").select(
        *columns, F.col("_rule.name").alias("rule"), F.when(F.col("_rule.allow"), "allow").otherwise("block").alias("verdict")
    ).unionAll(
        open_pages.select(
            *columns,
            F.lit(None).cast("string").alias("rule"),
            F.when(F.coalesce("_allow", F.lit(True)), "allow").otherwise("block").alias("verdict"),
        )
    )
