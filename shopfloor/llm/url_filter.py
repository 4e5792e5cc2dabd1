"""Filtering pages by explicit url rules and, where none fits, by their host's reputation.

Reputation is learnt from labelled pages. A host's share of good pages is a beta-binomial
estimate whose prior comes from its registered domain, whose own prior comes from the
suffix, whose prior comes from all hosts: a host with few labelled pages is judged mostly
by its surroundings, one with many by itself. A page is blocked only if even the upper
bound of its host's share is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import read_pages, stored
from shopfloor.session import new_work_dir

#: Host and path a url must begin with, and the verdict. The longest rule that fits decides.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Suffixes of two labels under which domains are registered; all others have one.
LONG_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz"]

#: Hosts whose upper bound lies below this share of good pages are blocked.
LEAST_GOOD = 0.5
#: Standard deviations from the estimate to its bound.
DEVIATIONS = 2.0

_LEVELS = ["suffix", "domain", "host"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty for a null url or one without ``://``; only A-Z are lower-cased."""
    part = lambda group: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _first_rule(rules: list[tuple[str, str, str]], result: int) -> Column:
    """For a few rules, tested from the longest on: the rule that fits, or its verdict."""
    found = F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = (F.concat(F.lit("."), "host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.lit((host + path, verdict)[result])).otherwise(found)
    return found


def _with_levels(hosts: DataFrame) -> DataFrame:
    labels = F.split("host", r"\.")
    long = F.array_join(F.slice(F.concat(F.array(F.lit(""), F.lit("")), labels), -2, 2), ".").isin(LONG_SUFFIXES)
    last = lambda n: F.substring_index("host", ".", -n)
    return hosts.withColumn("suffix", F.when(long, last(2)).otherwise(last(1))).withColumn(
        "domain", F.when(long, last(3)).otherwise(last(2))
    )


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, share, upper): estimated share of good pages, and its upper bound, per host.

    ``outcomes`` has host and good, a boolean; rows without either teach nothing. The weight
    of each prior, in pages, is estimated from how far the groups below it differ.
    """
    work = new_work_dir(outcomes.sparkSession, "reputation")
    seen = outcomes.filter("good IS NOT NULL AND host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good")
    )
    hosts = stored(_with_levels(seen), work, "hosts")
    # method of moments: what the shares vary beyond chance gives the weight of the common share
    share = F.col("total_good") / F.col("total")
    chance = share * (1 - share)
    whole = hosts.agg(F.sum("n").alias("total"), F.sum("good").alias("total_good"), F.count(F.lit(1)).alias("groups"))
    spread = hosts.crossJoin(F.broadcast(whole)).agg(  # one row
        F.max(share).alias("share"),
        F.max(chance).alias("chance"),
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - share, 2)).alias("between"),
        F.max("groups").alias("groups"),
        (F.max("total") - F.sum(F.col("n") * F.col("n")) / F.max("total")).alias("effective"),
    )
    beyond = F.expr("greatest((between - (groups - 1) * chance) / nullif(effective, 0), 0)")
    weight = F.least(F.greatest(F.coalesce(F.expr("chance / nullif(beyond, 0)") - 1, F.lit(1000.0)), F.lit(2.0)), F.lit(1000.0))
    prior = spread.withColumn("beyond", beyond).select(F.col("share").alias("prior"), weight.alias("weight"))

    known = hosts.crossJoin(F.broadcast(prior))  # one row
    for level in _LEVELS:
        if level != "host":
            groups = hosts.groupBy(level).agg(F.sum("n").alias("level_n"), F.sum("good").alias("level_good"))
            known = known.join(groups, level)
        else:
            known = known.withColumns({"level_n": F.col("n"), "level_good": F.col("good")})
        a = F.col("prior") * F.col("weight") + F.col("level_good")
        known = known.withColumns({"prior": a / (F.col("weight") + F.col("level_n")), "pages": F.col("weight") + F.col("level_n")})
        known = known.drop("level_n", "level_good")
    deviation = F.sqrt(F.col("prior") * (1 - F.col("prior")) / (F.col("pages") + 1))
    return known.select("host", F.col("prior").alias("share"), F.least(F.lit(1.0), F.col("prior") + DEVIATIONS * deviation).alias("upper"))


def good_page(html: Column) -> Column:
    """Whether a page reads like prose: at least 50 words in its markup-free text, and fewer
    than one symbol for every ten words. Null pages have no outcome."""
    text = F.regexp_replace(html, r"(?s)<(script|style|nav)\b.*?</\1>|<[^>]*+>|&[a-z]++;", " ")
    words = F.size(F.filter(F.split(text, r"\s+"), lambda w: w != ""))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return (words >= 50) & (10 * symbols < words)


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block), upper.

    ``outcomes`` (host, good) are labelled pages. Pages of hosts without labelled pages are
    allowed, as are urls without a host, unless a rule decides. An empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    reputation = stored(host_reputation(outcomes), new_work_dir(pages.sparkSession, "urls"), "reputation")
    judged = parts.join(reputation.select("host", "upper"), "host", "left")
    by_host = F.when(F.col("upper") < LEAST_GOOD, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(
        "page_id", "host", "path", _first_rule(rules, 0).alias("rule"),
        F.coalesce(_first_rule(rules, 1), by_host).alias("verdict"), "upper",
    )


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its verdict; hosts are judged by how their pages read."""
    pages = read_pages(spark, tables_dir)
    outcomes = pages.select(host_and_path(F.col("url"))[0].alias("host"), good_page(F.col("html")).alias("good"))
    return filter_urls(pages, outcomes)
