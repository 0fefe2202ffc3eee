"""Block and allow rules for URLs, found through their rarest literal token.

Every rule names a host, with its subdomains, and the start of a path. The tokens of all
URLs are counted, and each rule is filed under the one of its own tokens that fewest URLs have.
A URL's tokens then fetch the few rules that could fit, and only those run their
regular expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import settled

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK, ALLOW = "block", "allow"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    """Host labels and path parts that stand whole: a rule's last path part may be cut short."""
    return F.array_distinct(F.filter(F.split(text, "[./]"), lambda t: t != ""))


def rule_table(docs: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``rule, action, pattern, tokens`` from ``(action, host/path)`` pairs; a repeated rule blocks."""
    table = docs.sparkSession.createDataFrame(list(rules), "action string, rule string")
    table = table.groupBy("rule").agg(F.max("action").alias("action"))
    host = F.substring_index("rule", "/", 1)
    path = F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")
    quoted = lambda c: F.concat(F.lit(r"\Q"), c, F.lit(r"\E"))
    pattern = F.concat(F.lit(r"\A(?:[^/]*\.)?"), quoted(host), quoted(path))
    whole = F.concat(host, F.regexp_extract(path, r"\A(.*/)?", 1))
    return table.select("rule", "action", pattern.alias("pattern"), _tokens(whole).alias("tokens"))


def judged_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = ALLOW) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for every row of ``pages (page_id, url)``.

    A rule ``host/path`` fits that host and all its subdomains if the URL's path starts with the
    rule's. The longest fitting rule decides, ties by text; where none fits, ``rule`` is NULL and
    ``verdict`` is ``default``. A URL that is NULL or has no ``://`` has an empty host and
    path. Each distinct address is judged once, so a very common one costs no more than others.
    """
    placed = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    table = settled(rule_table(pages, rules), "url-rules")
    address = F.concat("host", "path")
    asked = placed.where("host <> ''").select(address.alias("address"), F.explode(_tokens(address)).alias("token"))
    own = table.select("rule", F.explode("tokens").alias("token"))
    counts = asked.join(own.select("token").distinct(), "token").groupBy("token").count()
    rarest = own.join(counts, "token").groupBy("rule").agg(F.min(F.struct("count", "token")).getField("token").alias("token"))
    index = settled(rarest.join(table, "rule").select("token", "rule", "action", "pattern"), "url-rule-index")
    fitting = asked.distinct().join(index, "token").where(F.expr("address rlike pattern"))
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", "action")).alias("best")
    decided = fitting.groupBy("address").agg(best).select("address", "best.rule", "best.action")
    found = placed.withColumn("address", address).join(decided, "address", "left")
    return found.select("page_id", "url", "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict"))
