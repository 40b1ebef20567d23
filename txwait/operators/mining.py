"""How long transactions really waited: pending transactions against those found in blocks.

A block may be read twice and a transaction mined again after a chain
reorganisation, so a transaction counts as mined at the latest known time of
its blocks. Hashes are compared in lower case. Both sides of every join hold
one row per hash, so neither repeated deliveries nor repeated receipts multiply rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwait.functions import hexcodec as hx
from txwait.functions.timeparts import HOUR_MICROS, minutes_between, seconds_between, utc_hour, utc_minute
from txwait.operators.documents import document_json, normalize_documents

TARGET_MINUTES = (10, 30, 60)
IN_TIME_SHARE = 0.9
BAND_GWEI = 5


def mined_times(mined: DataFrame) -> DataFrame:
    """The latest known block time of every mined hash; hashes without any known time are left out."""
    return mined.filter(F.col("block_timestamp").isNotNull()).groupBy(F.lower("hash").alias("hash")).agg(
        F.max("block_timestamp").alias("mined_at"))


def waiting_transactions(unique_txs: DataFrame, mined: DataFrame) -> DataFrame:
    """hash, seen_at, gas_price and mined_at (null: not mined) of transactions first seen before they were mined.

    ``unique_txs`` is ``activity.dedupe_by_hash`` output.
    """
    seen = unique_txs.select("hash", F.col("timestamp").alias("seen_at"), "gas_price")
    return seen.join(mined_times(mined), "hash", "left").filter("mined_at is null or mined_at > seen_at")


def observed_waits(waiting: DataFrame) -> DataFrame:
    """Training rows of the wait model from ``waiting_transactions``: hash, seen_at, gasprice, expectedTime in minutes."""
    return waiting.filter(F.col("mined_at").isNotNull()).select(
        "hash", "seen_at", F.col("gas_price").alias("gasprice"), minutes_between("seen_at", "mined_at").alias("expectedTime"))


def first_predictions(index_docs: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The earliest prediction per lower-case hash: hash, scored_at, gas_price, expected_time.

    Documents without a readable hash, gas price, prediction or scoring time
    don't count, nor do those scored after ``as_of``.
    """
    docs = normalize_documents(index_docs).dropna(subset=["hash", "gas_price", "expected_time", "scored_at"])
    if as_of is not None:
        docs = docs.filter(F.col("scored_at") <= as_of)
    first = F.min(F.struct("scored_at", "indexed_at", "doc_id", "gas_price", "expected_time"))
    return docs.groupBy(F.lower("hash").alias("hash")).agg(first.alias("d")).select(
        "hash", "d.scored_at", "d.gas_price", "d.expected_time")


def wait_prediction_error(index_docs: DataFrame, mined: DataFrame) -> DataFrame:
    """Per scoring hour and gas-price band: predicted and actual wait in minutes, and the mean absolute error."""
    actual = minutes_between("scored_at", "mined_at")
    known = F.col("mined_at").isNotNull()
    return first_predictions(index_docs).join(mined_times(mined), "hash", "left").groupBy(
        utc_hour("scored_at").alias("hour"), (F.floor(F.col("gas_price") / BAND_GWEI) * BAND_GWEI).cast("double").alias("band_gwei"),
    ).agg(
        F.count("*").alias("txs"), F.count("mined_at").alias("mined"),
        F.avg(F.when(known, F.col("expected_time"))).alias("avg_predicted"), F.avg(actual).alias("avg_actual"),
        F.avg(F.abs(F.col("expected_time") - actual)).alias("mae"),
    )


def overdue_transactions(index_docs: DataFrame, mined: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Scored transactions not mined at ``as_of`` (default: the latest block time) though their predicted wait is over.

    A transaction in a block of unknown time counts as mined.
    """
    now = mined.agg(F.max("block_timestamp")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    done = mined.filter(F.col("block_timestamp").isNull() | (F.col("block_timestamp") <= now)).select(F.lower("hash").alias("hash"))
    return first_predictions(index_docs, now).withColumn(
        "overdue_minutes", minutes_between("scored_at", now) - F.col("expected_time"),
    ).filter("overdue_minutes > 0").join(done, "hash", "left_anti")


def mempool_backlog(waiting: DataFrame) -> DataFrame:
    """Per minute, without gaps: transactions that arrived, were mined, and were pending at its end.

    Events are first counted per minute. The running total then goes over one
    row per minute, so its size follows the time covered, not the transactions.
    """
    events = waiting.select(F.explode(F.array(
        F.struct(F.col("seen_at").alias("at"), F.lit(1).alias("arrived"), F.lit(0).alias("mined")),
        F.struct(F.col("mined_at").alias("at"), F.lit(0).alias("arrived"), F.lit(1).alias("mined")))).alias("e")).select("e.*")
    minutes = events.filter(F.col("at").isNotNull()).groupBy(utc_minute("at").alias("minute")).agg(
        F.sum("arrived").alias("arrived"), F.sum("mined").alias("mined"))
    order = Window.orderBy("minute")
    step = F.expr("INTERVAL 1 MINUTE")
    until_next = F.coalesce(F.lead("minute").over(order) - step, F.col("minute"))
    filled = minutes.withColumn("pending", F.sum(F.col("arrived") - F.col("mined")).over(order)).withColumn(
        "until", until_next).withColumn("at", F.explode(F.sequence("minute", "until", step)))
    own = F.col("at") == F.col("minute")
    return filled.select(F.col("at").alias("minute"), F.when(own, F.col("arrived")).otherwise(0).alias("arrived"),
                         F.when(own, F.col("mined")).otherwise(0).alias("mined"), "pending")


def recommend_gas_price(waiting: DataFrame, mined: DataFrame, targets: tuple[int, ...] = TARGET_MINUTES,
                        share: float = IN_TIME_SHARE) -> DataFrame:
    """Per hour and target: the lowest price from which on at least ``share`` of transactions were mined in time.

    Transactions too young to be judged at the latest block time don't count.
    They are counted per price first; the running shares go over distinct prices.
    """
    latest = mined.agg(F.max("block_timestamp")).scalar()
    deadline = F.col("seen_at") + F.make_dt_interval(mins=F.col("target_minutes"))
    in_time = F.coalesce(F.col("mined_at") <= deadline, F.lit(False))
    prices = waiting.withColumn("target_minutes", F.explode(F.array(*[F.lit(t).cast("int") for t in targets]))).filter(
        deadline <= latest).groupBy(utc_hour("seen_at").alias("hour"), "target_minutes", "gas_price").agg(
        F.count("*").alias("n"), F.count_if(in_time).alias("in_time"))
    dearer = Window.partitionBy("hour", "target_minutes").orderBy(F.col("gas_price").desc())
    reached = F.sum("in_time").over(dearer) / F.sum("n").over(dearer) >= F.lit(share)
    return prices.withColumn("reached", reached).groupBy("hour", "target_minutes").agg(
        F.sum("n").alias("txs"), F.min(F.when(F.col("reached"), F.col("gas_price"))).alias("gas_price"))


def backtest_model_refresh(waits: DataFrame, fits: DataFrame) -> DataFrame:
    """Per hour: mean absolute error of the first fitted model, and of the newest one at each transaction's time.

    ``waits`` is ``observed_waits`` output; ``fits`` has one row per snapshot
    (snapshot_id, fetched_at, slope, intercept). Each fit is valid until the next
    one and is laid out over the hours it covers, so transactions find theirs by
    an equality join on the hour. Transactions before the first fit are left out.
    """
    order = Window.orderBy("fetched_at", "snapshot_id")
    last = waits.agg(F.max("seen_at")).scalar()
    valid = fits.select(
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"), "slope", "intercept",
        F.first("slope").over(order).alias("first_slope"), F.first("intercept").over(order).alias("first_intercept"))
    first_hour, last_hour = (F.floor(F.unix_micros(t) / HOUR_MICROS) for t in (F.col("valid_from"), F.least("valid_to", last)))
    models = valid.filter(F.col("valid_from") <= last).withColumn("model_hour", F.explode(F.sequence(first_hour, last_hour)))
    found = waits.withColumn("model_hour", F.floor(F.unix_micros("seen_at") / HOUR_MICROS)).join(models, "model_hour").filter(
        "seen_at >= valid_from and (valid_to is null or seen_at < valid_to)")

    def error(intercept: str, slope: str) -> Column:
        return F.avg(F.abs(F.col(intercept) + F.col(slope) * F.col("gasprice") - F.col("expectedTime")))

    return found.groupBy(utc_hour("seen_at").alias("hour")).agg(
        F.count("*").alias("txs"), error("first_intercept", "first_slope").alias("mae_fixed"), error("intercept", "slope").alias("mae_fresh"))


def replaced_transactions(unique_txs: DataFrame) -> DataFrame:
    """Transactions that their sender replaced by a later one with the same nonce.

    ``unique_txs`` is ``activity.dedupe_by_hash`` output that keeps the raw
    ``nonce``. Those without a sender or a readable nonce are left out.
    """
    txs = unique_txs.select("hash", F.lower("from").alias("sender"), hx.long_quantity(F.col("nonce")).alias("nonce"),
                            "gas_price", "timestamp", "partition", "offset").dropna(subset=["sender", "nonce"])
    order = Window.partitionBy("sender", "nonce").orderBy("timestamp", "partition", "offset")
    after = F.lead(F.struct("hash", "gas_price", "timestamp")).over(order)
    return txs.withColumn("next", after).filter(F.col("next").isNotNull()).select(
        "hash", F.col("next.hash").alias("replaced_by"), "sender", "nonce", "gas_price",
        F.col("next.gas_price").alias("new_gas_price"), seconds_between("timestamp", "next.timestamp").alias("after_seconds"))


def repaired_documents(index_docs: DataFrame, unique_txs: DataFrame) -> DataFrame:
    """Index documents with the ether amount of their transaction and a plain gas price.

    ``matched`` tells whether the topic has the transaction; otherwise the stored
    amount stays. ``doc`` is the document to write back under ``doc_id``; text
    that is no JSON object stays as it is.
    """
    docs = normalize_documents(index_docs, keep=("doc", "is_object"))
    # documents without a hash match nothing; a key of their own keeps them from meeting in one task
    key = F.coalesce(F.lower("hash"), F.concat(F.lit("document "), F.col("doc_id")))
    amounts = unique_txs.select(F.col("hash").alias("key"), F.col("value").alias("exact"))
    found = docs.withColumn("key", key).join(amounts, "key", "left").withColumn(
        "matched", F.col("exact").isNotNull()).withColumn("value", F.coalesce("exact", "value"))
    text = document_json(timestamp=F.get_json_object("doc", "$.timestamp"))
    return found.select("doc_id", "from", "to", "hash", "value", "gas_price", "expected_time", "scored_at", "matched",
                        "indexed_at", F.when(F.col("is_object"), text).otherwise(F.col("doc")).alias("doc"), "is_object")
