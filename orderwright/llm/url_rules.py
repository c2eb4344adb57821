"""URL rules found by their rarest literal token, so few regular expressions run.

A rule is ``host/path``, where ``*`` stands for any characters, but not for a ``/`` within the
host, and ``^`` for the edge of a run of letters and digits. It fits its host and all subdomains
if the URL's path starts with the rule's. Each rule is filed under one of its whole
literal tokens, the one that the fewest URLs have. A URL's tokens then fetch the rules filed
under them by a join, and only those are tried as regular expressions. Everything is DataFrame
operations; the verdict depends on host and path alone, so each distinct pair is judged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules for single sites and sections; the longest that fits decides.
SITE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: Words in the names of hosts that hardly hold text worth keeping, by subject.
UNWANTED_NAMES = {
    "adult": "porn porno xxx sex hentai nude nudes camgirls escort escorts milf erotic erotik fetish",
    "gambling": "casino casinos poker slots jackpot roulette blackjack betting sportsbook bingo togel",
    "pills": "viagra cialis levitra xanax tramadol pills steroids",
    "piracy": "warez torrent torrents keygen serialz nulled",
    "advertising": "adserver doubleclick popads clickbank adclick",
    "spam": "payday replica replicas spam linkfarm backlinks freebies",
}
#: Rules by name; they decide where no site rule fits.
NAME_RULES = [(f"*^{name}^*", "block") for names in UNWANTED_NAMES.values() for name in names.split()]

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Runs of ASCII letters and digits that nothing in the rule can make longer.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"


def rule_table(spark: SparkSession, site_rules: list[tuple[str, str]], name_rules: list[tuple[str, str]]) -> DataFrame:
    """(rule, verdict, is_site_rule) from lists of (rule, verdict)."""
    rows = [F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"), F.lit(s).alias("is_site_rule")) for rules, s in ((site_rules, True), (name_rules, False)) for r, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _tokens(column: str):
    return F.regexp_extract_all(F.translate(column, UPPER, LOWER), F.lit("[a-z0-9]+"), F.lit(0))


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """``rules`` with ``pattern`` and ``token``, the rarest of a rule's whole tokens among
    ``addresses`` (column ``address``), or '' for a rule that has none."""
    own = F.array_distinct(F.regexp_extract_all(F.translate("rule", UPPER, LOWER), F.lit(_WHOLE_TOKEN), F.lit(0)))
    tokens = rules.select("rule", F.explode_outer(own).alias("token"))
    seen = addresses.select(F.explode(F.array_distinct(_tokens("address"))).alias("token"))
    counts = seen.join(tokens.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = tokens.join(counts, "token", "left").groupBy("rule").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token")).alias("least"))
    literal = F.regexp_replace("rule", r"([^A-Za-z0-9/*^])", r"\\$1")
    edges = F.regexp_replace(literal, r"\^", "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))")
    host, path = F.regexp_extract(edges, "^[^/]*", 0), F.regexp_extract(edges, "/.*$", 0)
    pattern = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), F.regexp_replace(host, r"\*", "[^/]*"), F.regexp_replace(path, r"\*", ".*"))
    return rules.join(rarest, "rule").select("rule", "verdict", "is_site_rule", pattern.alias("pattern"), F.coalesce("least.token", F.lit("")).alias("token"))


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with column ``url``) plus host, path, rule, name_rule and verdict.

    The host is what follows the first ``://``, with A-Z lower-cased; the path comes after
    it, up to ``?`` or ``#``. A null URL, or one without ``://``, has neither and is allowed.
    The longest fitting site rule decides, else the longest name rule, else the URL is
    allowed; of two rules of one length, the one that sorts last. Rows are kept as they come.
    """
    part = lambda group: F.coalesce(F.regexp_extract("url", _ADDRESS, group), F.lit(""))
    placed = urls.withColumn("host", F.translate(part(1), UPPER, LOWER)).withColumn("path", part(2)).withColumn("address", F.concat("host", "path"))
    addresses = placed.select("address").where("address <> ''").distinct()
    tokens = F.array_union(_tokens("address"), F.array(F.lit("")))
    fitting = (
        addresses.select("address", F.explode(tokens).alias("token"))
        .join(index_rules(rules, placed), "token")
        .where("address rlike pattern")
        .groupBy("address")
        .agg(F.max(F.struct("is_site_rule", F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    )
    return placed.join(fitting, "address", "left").select(
        *urls.columns,
        "host",
        "path",
        F.when(F.col("best.is_site_rule"), F.col("best.rule")).alias("rule"),
        F.when(~F.col("best.is_site_rule"), F.col("best.rule")).alias("name_rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    """Every page's host, path, deciding rule and verdict.

    ``rules`` is a table as ``rule_table`` makes it, for instance a block list read from a file;
    by default, SITE_RULES and NAME_RULES decide.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, SITE_RULES, NAME_RULES) if rules is None else rules).drop("url")
