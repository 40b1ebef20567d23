"""Analytics over decoded topic transactions: repeats, senders, recipients, prices.

Most summaries start from one row per transaction hash (hashes compared in
lower case), because the topic delivers some transactions more than once.
All aggregations are partial-aggregated on the map side, so a hot sender or
recipient (one address may send a tenth of all transactions) sends one
partial row per task through the shuffle, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwait.functions.timeparts import utc_hour
from txwait.operators.transactions import accepted, decode_records

APPROX_RSD = 0.01  # relative standard deviation of the distinct-count sketches
QUANTILE_ACCURACY = 10_000  # rank error of percentile_approx is about n / accuracy


def accepted_with_time(records: DataFrame, raw: tuple[str, ...] = ()) -> DataFrame:
    """Accepted decoded records with their record timestamp and mined flag, and ``raw`` transaction fields as text."""
    return accepted(decode_records(records, keep=("timestamp",), raw=raw))


def dedupe_by_hash(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per lower-case hash: the earliest delivery (timestamp, partition, offset) and a count.

    ``decoded`` needs partition, offset, timestamp, from, to, hash, value, gas_price;
    ``keep`` names further columns to take from that delivery.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "from", "to", "value", "gas_price", *keep))
    return decoded.groupBy(F.lower("hash").alias("hash")).agg(
        first.alias("f"), F.count("*").alias("deliveries")
    ).select(
        "hash", F.col("f.partition").alias("partition"), F.col("f.offset").alias("offset"),
        F.col("f.from").alias("from"), F.col("f.to").alias("to"),
        F.col("f.value").alias("value"), F.col("f.gas_price").alias("gas_price"),
        "deliveries", F.col("f.timestamp").alias("timestamp"), *[F.col(f"f.{c}").alias(c) for c in keep],
    )


def duplicate_deliveries(decoded: DataFrame) -> DataFrame:
    """Hashes delivered at least twice, with first/last arrival and partitions involved."""
    return decoded.groupBy(F.lower("hash").alias("hash")).agg(
        F.count("*").alias("deliveries"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.countDistinct("partition").alias("partitions"),
    ).filter(F.col("deliveries") >= 2)


def sender_activity(unique_txs: DataFrame) -> DataFrame:
    """Per lower-case sender: distinct transactions, ether sent, gas prices, contract creations."""
    return unique_txs.groupBy(F.lower("from").alias("sender")).agg(
        F.count("*").alias("txs"), F.sum("value").alias("total_value"),
        F.avg("gas_price").alias("avg_gas_price"), F.max("gas_price").alias("max_gas_price"),
        F.count(F.when(F.col("to").isNull(), 1)).alias("creations"),
    )


def top_k(df: DataFrame, k: int, order: list, cols: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only k rows per partition travel.
    """
    top = df.orderBy(*order).limit(k)
    # The rank is numbered over the k rows left after the limit, in one partition.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def top_senders(unique_txs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with most distinct transactions (ties by address)."""
    act = sender_activity(unique_txs).filter(F.col("sender").isNotNull())
    return top_k(act, k, [F.col("txs").desc(), F.col("sender").asc()], ["sender", "txs"])


def top_recipients(unique_txs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` recipients with most distinct transactions, with the ether they received."""
    rec = unique_txs.filter(F.col("to").isNotNull()).groupBy(F.lower("to").alias("recipient")).agg(
        F.count("*").alias("txs"), F.sum("value").alias("total_value"))
    return top_k(rec, k, [F.col("txs").desc(), F.col("recipient").asc()], ["recipient", "txs", "total_value"])


def contract_creations(unique_txs: DataFrame) -> DataFrame:
    """Transactions with no recipient, which create contracts."""
    return unique_txs.filter(F.col("to").isNull()).select("hash", "from", "value", "gas_price")


def gas_price_histogram(unique_txs: DataFrame, band_gwei: float = 5.0) -> DataFrame:
    """Distinct transactions per gas-price band of ``band_gwei``."""
    band = (F.floor(F.col("gas_price") / band_gwei) * band_gwei).cast("double")
    return unique_txs.groupBy(band.alias("band_gwei")).agg(F.count("*").alias("txs"))


def hourly_gas_price_stats(unique_txs: DataFrame) -> DataFrame:
    """Per hour of first delivery: transactions and min/avg/max gas price, zero-price count."""
    return unique_txs.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count("*").alias("txs"), F.min("gas_price").alias("min_gas_price"),
        F.avg("gas_price").alias("avg_gas_price"), F.max("gas_price").alias("max_gas_price"),
        F.count(F.when(F.col("gas_price") == 0, 1)).alias("zero_price"),
    )


def approx_gas_price_quantiles(unique_txs: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate gas-price quantiles from one mergeable sketch (no sort of the data)."""
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    est = unique_txs.agg(F.percentile_approx("gas_price", qarr, QUANTILE_ACCURACY).alias("v"))
    return est.select(F.posexplode("v").alias("i", "gas_price")).select(
        F.element_at(qarr, F.col("i") + 1).alias("q"), F.col("gas_price").cast("double"))


def approx_distinct_senders(decoded: DataFrame) -> DataFrame:
    """Estimated number of distinct lower-case senders (HyperLogLog++)."""
    return decoded.filter(F.col("from").isNotNull()).agg(
        F.approx_count_distinct(F.lower("from"), APPROX_RSD).alias("senders"))


def approx_hourly_distinct_hashes(decoded: DataFrame) -> DataFrame:
    """Estimated distinct transactions per hour of record time."""
    return decoded.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.approx_count_distinct(F.lower("hash"), APPROX_RSD).alias("hashes"))


def approx_top_senders(decoded: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Heavy-hitter senders with at least ``share`` of the records, and estimated counts.

    A sketch of at most ``counters`` senders is built and merged in one
    aggregation, whatever the number of distinct senders.
    """
    senders = decoded.select(F.lower("from").alias("sender"))
    k = int(1 / share) + 1
    top = senders.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(sender, {k}, {counters})").alias("top"))
    return top.select("n", F.explode("top").alias("t")).filter(
        F.col("t.item").isNotNull() & (F.col("t.count") >= share * F.col("n"))).select(
        F.col("t.item").alias("sender"), F.col("t.count").cast("bigint").alias("records"))


def sample_transactions(decoded: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each record kept with probability ``fraction``, decided by a hash of the seed and its place in the topic.

    The same seed and records give the same sample, however the input is split into files and tasks.
    """
    place = F.xxhash64(F.lit(seed), "partition", "offset")
    return decoded.filter(F.pmod(place, F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30))))
