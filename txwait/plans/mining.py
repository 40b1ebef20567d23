"""Jobs that hold pending transactions and predictions against the transactions found in blocks."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwait.operators import activity as act
from txwait.operators import mining as mn
from txwait.operators import model as mdl
from txwait.operators import training as tr
from txwait.plans.activity import UNIQUE_TRANSACTIONS_SQL, unique_transactions
from txwait.plans.index import NORMALIZED_DOCUMENTS_SQL, index_docs
from txwait.plans.topic import records
from txwait.plans.training import FIT_MODEL_PER_SNAPSHOT_SQL, snapshots
from txwait.sources import index as idx
from txwait.sources.tables import read_back, read_table
from txwait.workspace import run_dir


def mined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions found in blocks, one row per receipt."""
    return read_table(spark, data_dir, "mined_transactions")


def waiting_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions seen before they were mined, with both times."""
    return mn.waiting_transactions(unique_transactions(spark, data_dir), mined_transactions(spark, data_dir))


def wait_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual waits of indexed transactions, per scoring hour and 5-gwei band."""
    return mn.wait_prediction_error(index_docs(spark, data_dir), mined_transactions(spark, data_dir))


def overdue_transactions(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Indexed transactions still not mined at ``as_of`` though their predicted wait is over."""
    return mn.overdue_transactions(index_docs(spark, data_dir), mined_transactions(spark, data_dir), as_of)


def mempool_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions arriving, mined and waiting, minute by minute."""
    return mn.mempool_backlog(waiting_transactions(spark, data_dir))


def recommend_gas_price(spark: SparkSession, data_dir: str, targets: tuple[int, ...] = mn.TARGET_MINUTES,
                        share: float = mn.IN_TIME_SHARE) -> DataFrame:
    """The lowest gas price that got transactions mined within each target time, hour by hour."""
    return mn.recommend_gas_price(waiting_transactions(spark, data_dir), mined_transactions(spark, data_dir), targets, share)


def replaced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending transactions replaced by another of the same sender and nonce."""
    decoded = act.accepted_with_time(records(spark, data_dir), raw=("nonce",))
    return mn.replaced_transactions(act.dedupe_by_hash(decoded, keep=("nonce",)))


def train_on_mined_waits(spark: SparkSession, data_dir: str, rows_path: str | None = None,
                         model_path: str | None = None) -> DataFrame:
    """Fit the wait model on waits observed on the chain; one row with the line and its in-sample errors.

    The training table (hash, seen_at, gasprice, expectedTime) goes to
    ``rows_path`` and the MLlib model, which ``load_wait_model`` reads for
    scoring, to ``model_path``; both are new paths (default: a fresh folder
    under the checkpoint folder). Raises EmptyTrainingSetError when no
    transaction was mined after it was seen.
    """
    base = run_dir(spark, "mined-waits")
    waits = mn.observed_waits(waiting_transactions(spark, data_dir))
    rows_path = rows_path or posixpath.join(base, "rows")
    waits.write.parquet(rows_path)
    training = read_back(rows_path, waits)
    m = mdl.fit_wait_model(training, save_to=model_path or posixpath.join(base, "model"))
    return mdl.in_sample_metrics(training, m).select(
        F.lit(m.n_rows).cast("bigint").alias("n_rows"), F.lit(m.slope).alias("slope"), F.lit(m.intercept).alias("intercept"), "mae", "rmse")


def backtest_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prediction error with the model fitted once at the start, and with one refitted on each snapshot."""
    waits = mn.observed_waits(waiting_transactions(spark, data_dir))
    fits = mdl.closed_form_fit(tr.training_rows(snapshots(spark, data_dir)), ["snapshot_id", "fetched_at"], "gasprice", "expected_time")
    return mn.backtest_model_refresh(waits, fits)


def repair_legacy_documents(spark: SparkSession, data_dir: str, target: str | None = None, path: str | None = None,
                            options: dict | None = None) -> DataFrame:
    """Correct the ether amounts of stored index documents from the topic, and flatten their gas prices.

    The whole index as it is after the repair (doc_id, indexed_at, doc) is
    written to the new Parquet table ``path`` (default: a fresh folder under the
    checkpoint folder). With an index ``target``, each repaired document also
    replaces the stored one there, under its own id. Repeating the job on its
    own output changes nothing.
    """
    repaired = mn.repaired_documents(index_docs(spark, data_dir), unique_transactions(spark, data_dir))
    base = run_dir(spark, "index-repair")
    repaired.write.parquet(posixpath.join(base, "repaired"))
    repaired = read_back(posixpath.join(base, "repaired"), repaired)
    repaired.select("doc_id", "indexed_at", "doc").write.parquet(path or posixpath.join(base, "index_docs.parquet"))
    if target:
        idx.replace_documents(repaired.filter("is_object"), target, options)
    return repaired.drop("indexed_at", "doc", "is_object")


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs above return (tables as views).

MINED_TIMES_SQL = """
SELECT lower(hash) AS hash, max(block_timestamp) AS mined_at FROM mined_transactions
WHERE block_timestamp IS NOT NULL GROUP BY 1
"""

WAITING_TRANSACTIONS_SQL = f"""
SELECT u.lhash AS hash, u."timestamp" AS seen_at, u.gas_price, m.mined_at
FROM ({UNIQUE_TRANSACTIONS_SQL}) u LEFT JOIN ({MINED_TIMES_SQL}) m ON m.hash = u.lhash
WHERE m.mined_at IS NULL OR m.mined_at > u."timestamp"
"""

OBSERVED_WAITS_SQL = f"""
SELECT hash, seen_at, gas_price AS gasprice, epoch_us(mined_at - seen_at) / 6e7 AS wait
FROM ({WAITING_TRANSACTIONS_SQL}) w WHERE mined_at IS NOT NULL
"""

FIRST_PREDICTIONS_SQL = f"""
SELECT lower(hash) AS hash, scored_at, gas_price, expected_time FROM ({NORMALIZED_DOCUMENTS_SQL}) n
WHERE hash IS NOT NULL AND gas_price IS NOT NULL AND expected_time IS NOT NULL AND scored_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(hash) ORDER BY scored_at, indexed_at, doc_id) = 1
"""

WAIT_PREDICTION_ERROR_SQL = f"""
SELECT date_trunc('hour', scored_at) AS hour, floor(gas_price / 5) * 5 AS band_gwei, count(*) AS txs, count(mined_at) AS mined,
       avg(expected_time) FILTER (WHERE mined_at IS NOT NULL) AS avg_predicted,
       avg(epoch_us(mined_at - scored_at) / 6e7) AS avg_actual,
       avg(abs(expected_time - epoch_us(mined_at - scored_at) / 6e7)) AS mae
FROM ({FIRST_PREDICTIONS_SQL}) p LEFT JOIN ({MINED_TIMES_SQL}) m USING (hash) GROUP BY 1, 2
"""

OVERDUE_TRANSACTIONS_SQL = f"""
SELECT * FROM (
  SELECT hash, scored_at, gas_price, expected_time,
         epoch_us((SELECT max(block_timestamp) FROM mined_transactions) - scored_at) / 6e7 - expected_time AS overdue_minutes
  FROM ({FIRST_PREDICTIONS_SQL.replace("WHERE hash", "WHERE scored_at <= (SELECT max(block_timestamp) FROM mined_transactions) AND hash")}) p
  WHERE hash NOT IN (SELECT lower(hash) FROM mined_transactions WHERE hash IS NOT NULL)
) WHERE overdue_minutes > 0
"""

MEMPOOL_BACKLOG_SQL = f"""
WITH waiting AS ({WAITING_TRANSACTIONS_SQL}), minutes AS (
  SELECT unnest(generate_series(date_trunc('minute', min(seen_at)),
                                date_trunc('minute', greatest(max(seen_at), max(mined_at))), INTERVAL 1 MINUTE)) AS minute FROM waiting
), arrived AS (SELECT date_trunc('minute', seen_at) AS minute, count(*) AS arrived FROM waiting GROUP BY 1),
mined AS (SELECT date_trunc('minute', mined_at) AS minute, count(*) AS mined FROM waiting GROUP BY 1)
SELECT minute, coalesce(arrived, 0) AS arrived, coalesce(mined, 0) AS mined,
       (SELECT count(*) FROM waiting WHERE seen_at < minute + INTERVAL 1 MINUTE
          AND (mined_at IS NULL OR mined_at >= minute + INTERVAL 1 MINUTE)) AS pending
FROM minutes LEFT JOIN arrived USING (minute) LEFT JOIN mined USING (minute)
"""

RECOMMEND_GAS_PRICE_SQL = f"""
WITH judged AS (
  SELECT date_trunc('hour', seen_at) AS hour, target_minutes, gas_price,
         coalesce(mined_at <= seen_at + to_minutes(target_minutes), false) AS in_time
  FROM ({WAITING_TRANSACTIONS_SQL}) w, (SELECT unnest([10, 30, 60]) AS target_minutes) t
  WHERE seen_at + to_minutes(target_minutes) <= (SELECT max(block_timestamp) FROM mined_transactions)
), shares AS (
  SELECT *, avg(CAST(in_time AS INTEGER)) OVER (PARTITION BY hour, target_minutes ORDER BY gas_price DESC) AS share FROM judged
)
SELECT hour, target_minutes, count(*) AS txs, min(gas_price) FILTER (WHERE share >= 0.9) AS gas_price FROM shares GROUP BY 1, 2
"""

REPLACED_TRANSACTIONS_SQL = f"""
WITH nonces AS (
  SELECT lhash AS hash, lower("from") AS sender, json_extract_string(text, '$.nonce') AS raw, gas_price, "timestamp", "partition", "offset"
  FROM ({UNIQUE_TRANSACTIONS_SQL}) u WHERE "from" IS NOT NULL
), numbered AS (
  SELECT *, TRY_CAST('0x0' || ltrim(substr(raw, 3), '0') AS BIGINT) AS nonce
  FROM nonces WHERE regexp_full_match(raw, '0x[0-9a-fA-F]+')
)
SELECT hash, lead(hash) OVER slot AS replaced_by, sender, nonce, gas_price, lead(gas_price) OVER slot AS new_gas_price,
       epoch_us(lead("timestamp") OVER slot - "timestamp") / 1e6 AS after_seconds
FROM numbered WHERE nonce IS NOT NULL
WINDOW slot AS (PARTITION BY sender, nonce ORDER BY "timestamp", "partition", "offset")
QUALIFY replaced_by IS NOT NULL
"""

TRAIN_ON_MINED_WAITS_SQL = f"""
WITH waits AS ({OBSERVED_WAITS_SQL}), stats AS (
  SELECT count(*) AS n_rows, avg(gasprice) AS mx, avg(wait) AS my, stddev_pop(gasprice) AS sx, stddev_pop(wait) AS sy,
         covar_pop(gasprice, wait) / stddev_pop(gasprice) AS z FROM waits
), line AS (
  SELECT *, sign(z) * greatest(abs(z) - 0.24, 0) / (sx * (1 + 0.06 / sy)) AS slope FROM stats
)
SELECT n_rows, slope, my - slope * mx AS intercept,
       (SELECT avg(abs(my - slope * mx + slope * gasprice - wait)) FROM waits) AS mae,
       (SELECT sqrt(avg(pow(my - slope * mx + slope * gasprice - wait, 2))) FROM waits) AS rmse
FROM line
"""

BACKTEST_MODEL_REFRESH_SQL = f"""
WITH fits AS MATERIALIZED ({FIT_MODEL_PER_SNAPSHOT_SQL}), fresh AS (
  SELECT w.*, f.slope, f.intercept FROM ({OBSERVED_WAITS_SQL}) w JOIN fits f ON f.fetched_at <= w.seen_at
  QUALIFY row_number() OVER (PARTITION BY w.hash ORDER BY f.fetched_at DESC, f.snapshot_id DESC) = 1
), fixed AS (SELECT slope AS slope0, intercept AS intercept0 FROM fits ORDER BY fetched_at, snapshot_id LIMIT 1)
SELECT date_trunc('hour', seen_at) AS hour, count(*) AS txs, avg(abs(intercept0 + slope0 * gasprice - wait)) AS mae_fixed,
       avg(abs(intercept + slope * gasprice - wait)) AS mae_fresh
FROM fresh, fixed GROUP BY 1
"""

REPAIR_LEGACY_DOCUMENTS_SQL = f"""
SELECT n.doc_id, n."from", n."to", n.hash, coalesce(u.value, n.value) AS value, n.gas_price, n.expected_time, n.scored_at,
       u.value IS NOT NULL AS matched
FROM ({NORMALIZED_DOCUMENTS_SQL}) n LEFT JOIN ({UNIQUE_TRANSACTIONS_SQL}) u ON lower(n.hash) = u.lhash
"""
