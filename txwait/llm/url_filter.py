r"""Allowing and blocking web addresses by rules, and by a language model where no rule fits.

Addresses that a rule decides teach two character models, one of allowed and
one of blocked addresses. A character is predicted from the ``CONTEXT``
characters before it. Where addresses show such a context too rarely, the
models fall back to a shorter one, down to the character's overall frequency.
An address that no rule fits is judged by the difference of its log-likelihoods
under both models, divided by its length and compared with a threshold.

The threshold is calibrated on the addresses that rules decide. Each of these
is scored without its own part in the counts, as it would otherwise look more
certain than an address that the models have not seen.

The models grow with the addresses, so they stay tables: every step is an
aggregation or a join by strings of characters. No window holds more rows than
there are characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwait.llm.tables import written
from txwait.sources.tables import read_table

#: (verdict, host and path); a rule also covers the host's subdomains, and the longest that fits decides.
DEFAULT_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Number of characters from which the next one is predicted.
CONTEXT = 5
_START, _END = "\x02", "\x03"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty where it is null or has no ``://``."""
    after = F.when(url.contains("://"), F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substring(url, F.length(after) + 4, F.length(url)), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules) -> Column:
    """struct(verdict, rule) of the longest rule that fits, or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(on_host & path.startswith(slash + rule_path), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,rule:string>"))


def _grams(addresses: DataFrame) -> DataFrame:
    """Each character of ``shown``, and the end, with the ``CONTEXT`` characters before it, as one row."""
    text = F.concat(F.lit(_START * CONTEXT), F.translate("shown", _UPPER, _LOWER), F.lit(_END))
    # the look-ahead takes the characters, the last dot moves on by one
    every = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{CONTEXT + 1}}}))."), F.lit(1))
    return addresses.select("address", "verdict", F.explode(every).alias("gram"))


def log_ratios(addresses: DataFrame, smoothing: float = 5.0, evidence: int = 3) -> DataFrame:
    """How much likelier allowed addresses are than blocked ones to go on with the last character of each ``gram``.

    ``addresses`` has one row per address: address (an id), shown and verdict
    (null if unknown; such an address adds its grams, but no counts). A context
    seen fewer than ``evidence`` times is not used. ``ratio`` is the difference
    of the logarithms; ``allow_ratio`` and ``block_ratio`` are the same with one
    allowed or one blocked occurrence less.
    """
    longest = written(_grams(addresses).groupBy("gram").agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")), "address-grams")

    def probability(verdict: str, less: int) -> Column:
        shorter = F.col(f"{verdict}_{less}")
        seen, total = (F.greatest(F.col(c) - less, F.lit(0)) for c in (verdict, f"{verdict}_total"))
        return F.when(F.col("allow_total") + F.col("block_total") >= evidence,
                      (seen + smoothing * shorter) / (total + smoothing)).otherwise(shorter).alias(f"{verdict}_{less}")

    cases = [(verdict, less) for verdict in ("allow", "block") for less in (0, 1)]
    model = None
    for size in range(1, CONTEXT + 2):
        same_context = Window.partitionBy(F.substring("gram", 1, size - 1))
        grams = longest.groupBy(F.substring("gram", -size, size).alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        grams = grams.withColumns({f"{v}_total": F.sum(v).over(same_context) for v in ("allow", "block")})
        if model is None:
            grams = grams.withColumns({f"{v}_{less}": 1 / F.count("*").over(same_context) for v, less in cases})
        else:
            grams = grams.withColumn("shorter", F.substring("gram", 2, size)).join(model.withColumnRenamed("gram", "shorter"), "shorter")
        model = grams.select("gram", *[probability(*case) for case in cases])
    return model.select("gram", F.log(F.col("allow_0") / F.col("block_0")).alias("ratio"),
                        F.log(F.col("allow_1") / F.col("block_0")).alias("allow_ratio"),
                        F.log(F.col("allow_0") / F.col("block_1")).alias("block_ratio"))


def filter_urls(pages: DataFrame, rules=DEFAULT_RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: page_id, host, path, rule (null where none fits), verdict and score.

    ``score`` is the length-normalised log-likelihood difference less the
    threshold, so the models allow from 0 on. They are taught by the distinct
    addresses that rules decide; if those are all of one kind, or none, the
    rest is allowed with score 0. Null and malformed addresses have an empty
    host and path and are judged as such. Ids may repeat or be null; other
    columns are ignored.
    """
    host, path = split_url(F.col(url_col).cast("string"))
    parts = pages.select(F.col(id_col).cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("decided", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "decided.rule", "decided.verdict", F.concat("host", "path").alias("shown"))
    parts = written(parts, "addresses")
    # few bytes make many rows below, so the distinct addresses are dealt to all tasks
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    addresses = written(parts.groupBy("shown").agg(F.max("verdict").alias("verdict")).repartition(tasks, "shown")
                        .withColumn("address", F.monotonically_increasing_id()), "distinct-addresses")
    ratio = F.when(F.col("verdict") == "allow", F.col("allow_ratio")).when(F.col("verdict") == "block", F.col("block_ratio")).otherwise(F.col("ratio"))
    scores = _grams(addresses).join(log_ratios(addresses), "gram").groupBy("address").agg(F.avg(ratio).alias("score"))
    scores = written(addresses.join(scores, "address").select("shown", "verdict", "score"), "address-scores")

    def moments(verdict: str) -> list[Column]:
        score = F.when(F.col("verdict") == verdict, F.col("score"))
        return [F.avg(score), F.greatest(F.stddev_pop(score), F.lit(1e-6))]

    good, good_spread, bad, bad_spread = scores.agg(*moments("allow"), *moments("block")).first()
    # the threshold lies equally many standard deviations from both means
    usable = good is not None and bad is not None
    score = F.col("score") - (good * bad_spread + bad * good_spread) / (good_spread + bad_spread) if usable else F.lit(0.0)
    return parts.join(scores.select("shown", score.alias("score")), "shown").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("score") >= 0, "allow").otherwise("block")).alias("verdict"), "score")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address with the rule or the model's verdict on it."""
    return filter_urls(read_table(spark, data_dir, "pages"))
