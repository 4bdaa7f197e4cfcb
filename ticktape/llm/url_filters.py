"""Allow and block pages by rules on their URLs.

Rules are indexed by the rarest token that a matching URL must contain. A URL's
tokens fetch its candidate rules, and only those run their regular expression,
so a list of a million rules costs each URL a handful of matches.

Two kinds of rules exist:

* site rules ``(verdict, host, path)`` fit a host, all its subdomains and every
  path that starts with the rule's; the longest fitting rule wins;
* pattern rules ``(verdict, pattern)`` decide where no site rule fits. In a
  pattern, ``*`` stands for any text, ``^`` for a separator or the end, ``|`` at
  either end for that end of the URL; letter case is ignored. The longest
  fitting pattern wins, block before allow. URLs that nothing fits are allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.tables import read

SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

# Pages without running text, or that only sessions and robots see.
PATTERN_RULES = [
    ("block", "://ads."), ("block", "/ads/"), ("block", "/banner/"),
    ("block", "/wp-login.php^"), ("block", "/wp-admin/"), ("block", "/cgi-bin/"),
    ("block", "/cart/checkout^"), ("block", "/user/login^"), ("block", "&sessionid="),
    ("block", "?sessionid="), ("block", "/search?q="), ("block", ".exe|"), ("block", ".zip|"),
    ("block", "/tag/*/feed^"), ("allow", "/ads/policy^"),
]

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
TOKEN = "[a-z0-9]+"
# Only a token with a literal separator on both sides is whole in every URL that matches.
WHOLE_TOKEN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, HOST_AND_PATH, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def site_rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Site rules as ``verdict, rule, is_site, regex, tokens``; they match ``.host/path``."""
    literal = F.concat(F.lit("."), "host", "path")
    return spark.createDataFrame(rules, "verdict string, host string, path string").select(
        "verdict", F.concat("host", "path").alias("rule"), F.lit(True).alias("is_site"),
        F.concat(F.lit("^[^/]*"), quoted(literal)).alias("regex"),
        # The last token may go on in the URL unless a separator ends it.
        F.regexp_extract_all(F.lower(literal), F.lit(WHOLE_TOKEN), F.lit(0)).alias("tokens"))


def pattern_rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Pattern rules in the same columns; they match the lower-cased URL."""
    low = F.lower("rule")
    body = F.regexp_replace(quoted(F.regexp_replace(low, r"^\||\|$", "")), r"\\\*", ".*")
    body = F.regexp_replace(body, r"\\\^", "(?:[^a-z0-9_.%-]|\\$)")
    return spark.createDataFrame(rules, "verdict string, rule string").select(
        "verdict", "rule", F.lit(False).alias("is_site"),
        F.concat(F.lit("(?s)"), F.when(low.startswith("|"), "^").otherwise(""), body,
                 F.when(low.endswith("|"), r"\z").otherwise("")).alias("regex"),
        F.regexp_extract_all(low, F.lit(WHOLE_TOKEN), F.lit(0)).alias("tokens"))


def quoted(text: Column) -> Column:
    """``text`` as a regular expression for itself."""
    return F.regexp_replace(text, r"([^A-Za-z0-9/])", r"\\$1")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` is a union of the rule tables above. ``rule`` names the site rule
    that decided, else null. Null URLs and URLs without ``://`` have an empty
    host and path and are allowed unless a pattern fits. Repeated rows stay;
    columns of ``pages`` named like a result column are replaced by it.
    """
    # The caller's columns go by their position until the end, so that no name clashes.
    own = [f"own_{i}" for i in range(len(pages.columns))]
    names, pages = pages.columns, pages.toDF(*own)
    known = F.col(own[names.index(url)])
    urls = pages.select(known.alias("_url")).where("_url is not null").distinct()
    # The empty token stands in every URL and fetches the rules that have no whole token.
    tokens = urls.select("_url", F.explode(F.array_union(
        F.regexp_extract_all(F.lower("_url"), F.lit(TOKEN), F.lit(0)), F.array(F.lit("")))).alias("token"))
    wanted = rules.select("*", F.explode(
        F.when(F.size("tokens") > 0, F.array_distinct("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    counts = tokens.join(wanted.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    # A rule whose token no URL has can't match and falls out here.
    index = (wanted.join(counts, "token", "left")
             .groupBy("verdict", "rule", "is_site", "regex")
             .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")).alias("rarest"))
             .select("verdict", "rule", "is_site", "regex", F.col("rarest.token").alias("token")))
    subject = F.when(F.col("is_site"), F.concat(F.lit("."), host_of(F.col("_url")), path_of(F.col("_url")))
                     ).otherwise(F.lower("_url"))
    rank = F.struct("is_site", F.length("rule"), F.col("verdict") == "block", "rule", "verdict")
    decided = (tokens.join(index, "token").where(F.regexp_like(subject, F.col("regex")))
               .groupBy("_url").agg(F.max(rank).alias("_best")))
    new = {"host": host_of(known), "path": path_of(known),
           "rule": F.when(F.col("_best.is_site"), F.col("_best.rule")),
           "verdict": F.coalesce("_best.verdict", F.lit("allow"))}
    joined = pages.join(decided, known == F.col("_url"), "left")
    return joined.select(*[F.col(o).alias(c) for o, c in zip(own, names) if c not in new], *[v.alias(k) for k, v in new.items()])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the verdict on its URL under the standard rules."""
    rules = site_rule_table(spark, SITE_RULES).unionByName(pattern_rule_table(spark, PATTERN_RULES))
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
