"""Jobs summarising decoded topic transactions: repeats, senders, recipients, prices, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txwait.operators import activity as act
from txwait.operators import topic_health as th
from txwait.operators.transactions import decode_transactions
from txwait.plans.topic import DECODED_RECORDS_SQL
from txwait.plans.topic import records


def unique_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded transaction per lower-case hash, with its first delivery time."""
    return act.dedupe_by_hash(act.accepted_with_time(records(spark, data_dir)))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hash: the earliest delivery's fields and the number of deliveries."""
    return unique_transactions(spark, data_dir).drop("timestamp")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes delivered more than once, with when the copies arrived."""
    return act.duplicate_deliveries(act.accepted_with_time(records(spark, data_dir)))


def sender_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: distinct transactions, ether sent, gas prices, contract creations."""
    return act.sender_activity(unique_transactions(spark, data_dir))


def top_senders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten senders with the most distinct transactions."""
    return act.top_senders(unique_transactions(spark, data_dir), k)


def top_recipients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten recipients with the most distinct transactions."""
    return act.top_recipients(unique_transactions(spark, data_dir), k)


def contract_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions without a recipient."""
    return act.contract_creations(unique_transactions(spark, data_dir))


def gas_price_histogram(spark: SparkSession, data_dir: str, band_gwei: float = 5.0) -> DataFrame:
    """Distinct transactions per 5-gwei band."""
    return act.gas_price_histogram(unique_transactions(spark, data_dir), band_gwei)


def hourly_gas_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas price of pending transactions hour by hour."""
    return act.hourly_gas_price_stats(unique_transactions(spark, data_dir))


def approx_gas_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile gas price of distinct transactions."""
    return act.approx_gas_price_quantiles(unique_transactions(spark, data_dir))


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct senders of accepted records."""
    return act.approx_distinct_senders(act.accepted_with_time(records(spark, data_dir)))


def approx_hourly_distinct_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct transactions per hour of record time."""
    return act.approx_hourly_distinct_hashes(act.accepted_with_time(records(spark, data_dir)))


def approx_top_senders(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter senders (at least ``share`` of accepted records) with estimated counts."""
    return act.approx_top_senders(act.accepted_with_time(records(spark, data_dir)), share)


def sample_transactions(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of decoded transactions."""
    return act.sample_transactions(decode_transactions(records(spark, data_dir)), fraction, seed)


def mined_at_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: accepted records, those already mined when looked up, and the share."""
    return th.mined_at_lookup(act.accepted_with_time(records(spark, data_dir)))


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range and gaps, time range and late records."""
    return th.partition_offset_summary(records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than ten minutes behind the event time already seen in their partition."""
    return th.late_records(records(spark, data_dir))


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs above return (tables as views).

UNIQUE_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT lower(hash) AS lhash, *, count(*) OVER (PARTITION BY lower(hash)) AS deliveries,
         row_number() OVER (PARTITION BY lower(hash) ORDER BY "timestamp", "partition", "offset") AS rn
  FROM ({DECODED_RECORDS_SQL}) d WHERE reason IS NULL
) WHERE rn = 1
"""

DEDUPE_TRANSACTIONS_SQL = f"""
SELECT lhash AS hash, "partition", "offset", "from", "to", value, gas_price, deliveries
FROM ({UNIQUE_TRANSACTIONS_SQL}) u
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT lower(hash) AS hash, count(*) AS deliveries, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp, count(DISTINCT "partition") AS partitions
FROM ({DECODED_RECORDS_SQL}) d WHERE reason IS NULL
GROUP BY lower(hash) HAVING count(*) >= 2
"""

SENDER_ACTIVITY_SQL = f"""
SELECT lower("from") AS sender, count(*) AS txs, sum(value) AS total_value,
       avg(gas_price) AS avg_gas_price, max(gas_price) AS max_gas_price,
       count(*) FILTER (WHERE "to" IS NULL) AS creations
FROM ({UNIQUE_TRANSACTIONS_SQL}) u GROUP BY lower("from")
"""

TOP_SENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY txs DESC, sender) AS INTEGER) AS rank, sender, txs
FROM ({SENDER_ACTIVITY_SQL}) a WHERE sender IS NOT NULL
ORDER BY txs DESC, sender LIMIT 10
"""

TOP_RECIPIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY txs DESC, recipient) AS INTEGER) AS rank, recipient, txs, total_value
FROM (SELECT lower("to") AS recipient, count(*) AS txs, sum(value) AS total_value
      FROM ({UNIQUE_TRANSACTIONS_SQL}) u WHERE "to" IS NOT NULL GROUP BY lower("to")) r
ORDER BY txs DESC, recipient LIMIT 10
"""

CONTRACT_CREATIONS_SQL = f"""
SELECT lhash AS hash, "from", value, gas_price FROM ({UNIQUE_TRANSACTIONS_SQL}) u WHERE "to" IS NULL
"""

GAS_PRICE_HISTOGRAM_SQL = f"""
SELECT floor(gas_price / 5) * 5 AS band_gwei, count(*) AS txs
FROM ({UNIQUE_TRANSACTIONS_SQL}) u GROUP BY 1
"""

HOURLY_GAS_PRICE_STATS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS txs, min(gas_price) AS min_gas_price,
       avg(gas_price) AS avg_gas_price, max(gas_price) AS max_gas_price,
       count(*) FILTER (WHERE gas_price = 0) AS zero_price
FROM ({UNIQUE_TRANSACTIONS_SQL}) u GROUP BY 1
"""

MINED_AT_LOOKUP_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS txs, count(*) FILTER (WHERE mined) AS mined,
       count(*) FILTER (WHERE mined) / count(*) AS share
FROM ({DECODED_RECORDS_SQL}) d WHERE reason IS NULL GROUP BY 1
"""

LATE_RECORDS_SQL = """
SELECT "partition", "offset", "timestamp", lateness_seconds FROM (
  SELECT *, epoch_us(max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - "timestamp") / 1e6 AS lateness_seconds
  FROM tx_records
) WHERE lateness_seconds > 600
"""

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE lateness_seconds > 600) AS late
FROM (
  SELECT *, epoch_us(max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - "timestamp") / 1e6 AS lateness_seconds
  FROM tx_records
) GROUP BY "partition"
"""
