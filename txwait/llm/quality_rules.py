"""Quality rules for documents, and for the hosts they come from.

Each document is measured and judged by two rules: too few words, and too many
words in repeated five-word runs. A host whose documents mostly fail is dropped
as a whole. A host with few documents says little about itself, so its failure
rate is first drawn towards the others': the rates of all hosts give a beta
prior, and a host's rate is the mean of its posterior.

Everything is SQL expressions. The measures of a document come from its own row;
only counts per host are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwait.llm.tables import written
from txwait.sources.tables import read_table

_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_RUN = 5


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def repeated_run_words(words: Column, run: int = _RUN) -> Column:
    """Number of words in runs of ``run`` words that occur at least twice in the array ``words``.

    The runs' hashes are sorted with their places, so equal runs are neighbours.
    """
    def places(runs: Column) -> Column:
        repeated = F.filter(runs, lambda x, i: (F.get(runs, i - 1)["hash"] == x["hash"]) | (F.get(runs, i + 1)["hash"] == x["hash"]))
        return F.sort_array(F.transform(repeated, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.lit(run), F.coalesce(F.get(at, i + 1) - x, F.lit(run))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - run + 1),
                       lambda i: F.struct(F.xxhash64(F.slice(words, i, run)).alias("hash"), i.alias("at")))
    found = _let(F.sort_array(runs), lambda s: _let(places(s), covered))
    return F.when(F.size(words) > run, F.coalesce(found, F.lit(0))).otherwise(0)


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """doc_id, host, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every row."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    parts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(host_col).cast("string").alias("host"),
                        F.array_remove(F.split(text, _SPACES), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return parts.select("doc_id", "host", "words", F.array_join("words", "").alias("joined"),
                        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")).select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"), F.length("joined").cast("long").alias("word_chars"),
        (F.length("joined") - F.length(F.translate("joined", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        "n_dup_lines", repeated_run_words(F.col("words")).cast("long").alias("n_repeat_words"))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """host, documents, failures and rate: each host's share of failures, shrunk by a beta prior fitted to all hosts.

    Every host counts the same for the prior, whatever its size. The prior has
    the hosts' mean rate and the part of their variance that sampling doesn't
    explain: the chance that two different documents of a host both fail is the
    mean square of the true rates. The prior never weighs more than the
    documents of an average host, so a large host is judged by its own, also
    where it is the only one that differs.
    """
    hosts = written(judged.groupBy("host").agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")), "hosts")
    documents, failures = F.col("documents").cast("double"), F.col("failures").cast("double")
    share, several = failures / documents, documents > 1
    stats = hosts.agg(F.coalesce(F.avg(F.when(several, share)), F.avg(share)), F.avg(F.when(several, share * (failures - 1) / (documents - 1))),
                      F.avg(documents)).first()
    mean, square, size = (float(x or 0) for x in stats)
    spread = square - mean * mean
    weight = min(size, max(1.0, mean * (1 - mean) / spread - 1)) if spread > 0 else size
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def apply_quality_rules(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, max_host_rate: float = 0.5,
                        id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The measures of every row with base_failed (its own rules), host_rate and kept.

    A row is kept when its own rules and its host pass. Null counts as an empty
    text, which fails; rows without a host are judged as one host. Repeated rows
    each count. Other columns are ignored.
    """
    measured = measure_documents(docs, id_col, text_col, host_col)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = written(measured.withColumn("base_failed", failed), "measured")
    rates = host_failure_rates(judged).select(F.col("host").alias("rated_host"), F.col("rate").alias("host_rate"))
    return judged.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left").drop("rated_host").withColumn(
        "kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and verdict, with its source taken as its host."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))
