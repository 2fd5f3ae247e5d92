"""URL filters: pattern rules looked up by their rarest literal token.

A rule is matched against a URL's host and path written together. It must fit
at the start of the host or after one of its dots, ``*`` stands for any run of
characters, and what follows the rule's end does not matter: ``example.com/en/``
fits that host and every subdomain, ``*-pills.`` fits any host label ending so.

Testing every rule on every URL would not scale with the rule list. Each rule is
therefore filed under one of its literal tokens, the one that the fewest URLs
hold, and a URL's own tokens fetch the few rules worth a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.operators.common import broadcast_if_small
from storelift.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Rules on sites come first, the longest that fits deciding.
SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# Patterns of unwanted pages, for URLs that no site rule covers.
PATTERN_RULES = (
    ("*adult-", "block"),
    ("*spam-", "block"),
    ("*-spam.", "block"),
    ("*-pills.", "block"),
    ("*-pills/", "block"),
    ("*.casino/", "block"),
    ("*-casino.", "block"),
    ("*/casino/", "block"),
    ("*-porn.", "block"),
    ("*/porn/", "block"),
    ("*.xxx/", "block"),
    ("*/doorway/*/index.", "block"),
    ("*payday-loans", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, *rule_sets: tuple[tuple[str, str], ...]) -> DataFrame:
    """Rules as rows (rule, verdict, rank); a rule of an earlier set outranks those of later sets."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(-rank).alias("rank"))
            for rank, rules in enumerate(rule_sets) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row by the rules (rule, verdict, rank).

    The rule with the highest rank decides, then the longest, then the last in
    text order; ``otherwise`` is the verdict where none fits. Returns page_id,
    url, host, path, rule and verdict, one row for each input row. A null URL or
    one without ``://`` has an empty host and path and fits no rule. Repeated
    rows stay; an empty table gives an empty result; other columns are ignored.
    """
    pages = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    target = F.concat("host", "path")
    # Every URL also has the empty token, which fetches the rules without a usable one.
    probes = (
        pages.where(F.col("host") != "").select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_append(F.array_distinct(
            F.regexp_extract_all(F.translate(target, UPPER, LOWER), F.lit("[a-z0-9]+"), F.lit(0))), F.lit(""))).alias("token"))
    )
    # A token counts only if the rule fixes the characters on both sides of it.
    whole = F.regexp_extract_all(F.translate("rule", UPPER, LOWER), F.lit("(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), F.lit(0))
    fitted = F.regexp_replace(F.regexp_replace("rule", r"([.+?^$(){}|\[\]\\])", r"\\$1"), r"\*", ".*")
    tokens = rules.select(
        "rule", "verdict", "rank", F.concat(F.lit(r"(?s)^([^/]*\.)?"), fitted).alias("pattern"),
        F.explode(F.when(F.size(whole) > 0, F.array_distinct(whole)).otherwise(F.array(F.lit("")))).alias("token"))
    seen = probes.join(broadcast_if_small(tokens.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("urls"))
    index = (
        tokens.join(seen, "token", "left").groupBy("rule", "verdict", "rank", "pattern")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token"))["token"].alias("token"))
    )
    judged = (
        probes.join(broadcast_if_small(index), "token").where(F.regexp_like(target, F.col("pattern")))
        .groupBy("host", "path").agg(F.max(F.struct("rank", F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    )
    return pages.join(judged, ["host", "path"], "left").select(
        "page_id", "url", "host", "path", F.col("best.rule").alias("rule"), F.col("best.rank").alias("rank"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the site rules, and by the pattern rules where no site rule fits.

    ``rule`` names the deciding site rule, ``pattern`` the deciding pattern rule.
    """
    judged = filter_urls(read_table(spark, folder, "pages"), rule_table(spark, SITE_RULES, PATTERN_RULES))
    return judged.select("page_id", "host", "path", F.when(F.col("rank") == 0, F.col("rule")).alias("rule"), "verdict",
                         F.when(F.col("rank") < 0, F.col("rule")).alias("pattern"))
