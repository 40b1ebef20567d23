"""Jobs over the transaction topic: reading, parsing, decoding and quarantining."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwait.functions import hexcodec as hx
from txwait.functions import jsonvalue as js
from txwait.operators import transactions as tx
from txwait.sources.tables import read_back, read_table, table_path
from txwait.sources.topic import read_topic, read_topic_stream
from txwait.streaming import runner
from txwait.workspace import run_dir


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic records of a data folder."""
    return read_table(spark, data_dir, "tx_records")


def read_transaction_topic(spark: SparkSession, data_dir: str, kafka_options: dict | None = None,
                           starting_offsets: str | None = None, subscription: str | None = None) -> DataFrame:
    """Every topic record from the earliest offset: partition, offset, timestamp, key, value.

    With a ``subscription`` folder, only what came since its last use, as ``subscribe_to_topic`` gives it.
    """
    if subscription:
        return subscribe_to_topic(spark, data_dir, subscription, kafka_options, starting_offsets or "latest")
    return read_topic(spark, table_path(data_dir, "tx_records"), kafka_options, starting_offsets or "earliest")


def subscribe_to_topic(spark: SparkSession, data_dir: str, subscription: str, kafka_options: dict | None = None,
                       starting_offsets: str = "latest", resent_within: str | None = None) -> DataFrame:
    """The topic records that came since the last call with the same ``subscription`` folder.

    The first call begins at ``starting_offsets``; with ``latest`` it returns
    nothing and remembers the place. The folder keeps the progress and, under
    ``records``, what was returned. A landed topic is read from its first file on.
    """
    stream = read_topic_stream(spark, table_path(data_dir, "tx_records"), kafka_options, starting_offsets, resent_within=resent_within)
    out = posixpath.join(subscription, "records")
    new: list[str] = []

    def keep(batch: DataFrame, batch_id: int) -> None:
        runner.append_batch(batch, out, batch_id)
        new.append(runner.batch_folder(out, batch_id))

    runner.await_completion(runner.foreach_batch_sink(stream, keep, posixpath.join(subscription, "checkpoint")))
    return spark.read.schema(stream.schema).parquet(*new) if new else spark.createDataFrame([], stream.schema)


def message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record values without their keys."""
    return tx.message_values(records(spark, data_dir))


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen raw transaction fields of every record, with unparseable text aside."""
    return tx.parse_transactions(records(spark, data_dir))


def prune_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five fields scoring uses, for records that are JSON objects."""
    return tx.prune_transactions(records(spark, data_dir))


def _object_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    r = js.parse_once(records(spark, data_dir), "value", "_v")
    return r.filter(js.is_object(F.col("_v"))).select(
        "partition", "offset", js.as_text(js.field(F.col("_v"), name)).alias("_hex"))


def gas_price_gwei(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas price hex and whole gwei (fraction truncated) per record that is a JSON object."""
    r = _object_field(spark, data_dir, "gasPrice")
    return r.select("partition", "offset", F.col("_hex").alias("gas_price_hex"),
                    hx.gas_price_gwei(F.col("_hex")).alias("gas_price"))


def gas_price_exact_gwei(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas price hex and gwei with the fraction kept."""
    r = _object_field(spark, data_dir, "gasPrice")
    return r.select("partition", "offset", F.col("_hex").alias("gas_price_hex"),
                    hx.gas_price_exact_gwei(F.col("_hex")).alias("gas_price"))


def value_eth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer value hex and ether, exact before the final rounding, at any width up to 256 bits."""
    r = _object_field(spark, data_dir, "value")
    return r.select("partition", "offset", F.col("_hex").alias("value_hex"),
                    hx.value_eth(F.col("_hex")).alias("value_eth"))


def value_eth_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer value in ether with the legacy unpadded-remainder decoding."""
    r = _object_field(spark, data_dir, "value")
    return r.select("partition", "offset", F.col("_hex").alias("value_hex"),
                    hx.value_eth_legacy(F.col("_hex")).alias("value_eth"))


def value_wei(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer value as exact integer wei in decimal text."""
    r = _object_field(spark, data_dir, "value")
    return r.select("partition", "offset", hx.value_wei_text(F.col("_hex")).alias("wei"))


def decode_transactions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Accepted records decoded to sender, recipient, hash, ether and whole gwei.

    One pass writes every record to ``out_path`` (default: a fresh folder under
    the checkpoint folder), partitioned by ``outcome``: the decoded rows under
    ``outcome=accepted`` and, alongside, the rejects with their text and reason
    under ``outcome=rejected``. The accepted rows are read back from there.
    """
    path = out_path or posixpath.join(run_dir(spark, "decode"), "records")
    d = tx.decode_records(records(spark, data_dir), keep=())
    ok = F.col("reject_reason").isNull()
    routed = d.select(
        *tx.DECODED_COLUMNS,
        F.when(~ok, F.col("value_text_")).alias("record"), F.col("reject_reason").alias("reason"),
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    routed.write.partitionBy("outcome").parquet(path)
    return read_back(path, routed).filter(F.col("outcome") == "accepted").select(*tx.DECODED_COLUMNS)


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be decoded, with the first reason."""
    return tx.transaction_rejects(records(spark, data_dir))


def strict_decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded transactions, failing on the first rejected record."""
    return tx.strict_decode_transactions(records(spark, data_dir))


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over the tables registered
# as views under their names. They restate the rules in SQL (JSON functions,
# hexadecimal casts), so tests can compare the Spark jobs with them.

DECODED_RECORDS_SQL = r"""
WITH parsed AS (
  SELECT "partition", "offset", "timestamp", value AS text,
         CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM tx_records
), fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(text, '$.hash') END AS hash_type,
    CASE WHEN is_obj THEN json_extract_string(text, '$.hash') END AS hash,
    CASE WHEN is_obj THEN json_extract_string(text, '$.from') END AS "from",
    CASE WHEN is_obj THEN json_extract_string(text, '$.to') END AS "to",
    CASE WHEN is_obj THEN json_extract_string(text, '$.gasPrice') END AS gp,
    CASE WHEN is_obj THEN json_extract_string(text, '$.value') END AS val,
    CASE WHEN is_obj THEN coalesce(json_type(text, '$.blockNumber'), 'NULL') <> 'NULL' ELSE false END AS mined
  FROM parsed
), digits AS (
  SELECT *,
    regexp_full_match(coalesce(gp, ''), '0x[0-9a-fA-F]+') AS gp_hex,
    ltrim(lower(substr(gp, 3)), '0') AS gp_digits,
    regexp_full_match(coalesce(val, ''), '0x[0-9a-fA-F]+') AS val_hex,
    ltrim(lower(substr(val, 3)), '0') AS val_digits
  FROM fields
), numbers AS (
  SELECT *,
    CASE WHEN gp_hex AND length(gp_digits) <= 16
         THEN CASE WHEN gp_digits = '' THEN 0 ELSE TRY_CAST('0x' || gp_digits AS UBIGINT) END END AS gas_wei,
    CASE WHEN val_hex AND length(val_digits) <= 64 THEN lpad(val_digits, 64, '0') END AS val64
  FROM digits
)
SELECT "partition", "offset", "timestamp", text, "from", "to", hash, mined,
  CAST(gas_wei // 1000000000 AS DOUBLE) AS gas_price,
  (CAST(('0x' || substr(val64, 1, 16))::UBIGINT AS DOUBLE) * pow(2, 192)
   + CAST(('0x' || substr(val64, 17, 16))::UBIGINT AS DOUBLE) * pow(2, 128)
   + CAST(('0x' || substr(val64, 33, 16))::UBIGINT AS DOUBLE) * pow(2, 64)
   + CAST(('0x' || substr(val64, 49, 16))::UBIGINT AS DOUBLE)) / 1e18 AS value,
  CASE WHEN text IS NULL THEN 'null_value'
       WHEN NOT is_obj THEN 'not_object'
       WHEN coalesce(hash_type, '') <> 'VARCHAR' THEN 'missing_hash'
       WHEN gas_wei IS NULL OR gas_wei >= 9223372036854775808 THEN 'bad_gas_price'
       WHEN val64 IS NULL THEN 'bad_value' END AS reason
FROM numbers
"""

MESSAGE_VALUES_SQL = 'SELECT "partition", "offset", value FROM tx_records'

READ_TRANSACTION_TOPIC_SQL = 'SELECT "partition", "offset", "timestamp", "key", value FROM tx_records'

DECODE_TRANSACTIONS_SQL = f"""
SELECT "partition", "offset", "from", "to", hash, value, gas_price
FROM ({DECODED_RECORDS_SQL}) d WHERE reason IS NULL
"""

TRANSACTION_REJECTS_SQL = f"""
SELECT "partition", "offset", text AS value, reason
FROM ({DECODED_RECORDS_SQL}) d WHERE reason IS NOT NULL
"""

OBJECT_FIELDS_SQL = """
SELECT "partition", "offset", value AS text,
       CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
FROM tx_records
"""

PRUNE_TRANSACTIONS_SQL = f"""
SELECT "partition", "offset", json_extract_string(text, '$.from') AS "from",
       json_extract_string(text, '$.gasPrice') AS "gasPrice", json_extract_string(text, '$.hash') AS hash,
       json_extract_string(text, '$.to') AS "to", json_extract_string(text, '$.value') AS value
FROM ({OBJECT_FIELDS_SQL}) o WHERE is_obj
"""

PARSE_TRANSACTIONS_SQL = f"""
SELECT "partition", "offset",
  {", ".join(f"CASE WHEN is_obj THEN json_extract_string(text, '$.{f}') END AS \"{f}\"" for f in (
      "blockHash", "blockNumber", "from", "gas", "gasPrice", "hash", "input", "nonce", "r", "s", "to",
      "transactionIndex", "v", "value"))},
  CASE WHEN NOT is_obj THEN text END AS corrupt_record
FROM ({OBJECT_FIELDS_SQL}) o
"""

GAS_PRICE_GWEI_SQL = f"""
SELECT "partition", "offset", gp AS gas_price_hex,
  CASE WHEN gas_wei < 9223372036854775808 THEN CAST(gas_wei // 1000000000 AS DOUBLE) END AS gas_price
FROM (
  SELECT "partition", "offset", gp,
    CASE WHEN regexp_full_match(coalesce(gp, ''), '0x[0-9a-fA-F]+') AND length(ltrim(lower(substr(gp, 3)), '0')) <= 16
         THEN CASE WHEN ltrim(lower(substr(gp, 3)), '0') = '' THEN 0
                   ELSE TRY_CAST('0x' || ltrim(lower(substr(gp, 3)), '0') AS UBIGINT) END END AS gas_wei
  FROM (SELECT *, json_extract_string(text, '$.gasPrice') AS gp FROM ({OBJECT_FIELDS_SQL}) o WHERE is_obj)
)
"""

GAS_PRICE_EXACT_GWEI_SQL = GAS_PRICE_GWEI_SQL.replace(
    "CAST(gas_wei // 1000000000 AS DOUBLE)", "CAST(CAST(gas_wei AS DECIMAL(38, 0)) / 1000000000 AS DOUBLE)")

VALUE_ETH_SQL = f"""
SELECT "partition", "offset", val AS value_hex,
  (CAST(('0x' || substr(val64, 1, 16))::UBIGINT AS DOUBLE) * pow(2, 192)
   + CAST(('0x' || substr(val64, 17, 16))::UBIGINT AS DOUBLE) * pow(2, 128)
   + CAST(('0x' || substr(val64, 33, 16))::UBIGINT AS DOUBLE) * pow(2, 64)
   + CAST(('0x' || substr(val64, 49, 16))::UBIGINT AS DOUBLE)) / 1e18 AS value_eth
FROM (
  SELECT "partition", "offset", val,
    CASE WHEN regexp_full_match(coalesce(val, ''), '0x[0-9a-fA-F]+') AND length(ltrim(lower(substr(val, 3)), '0')) <= 64
         THEN lpad(ltrim(lower(substr(val, 3)), '0'), 64, '0') END AS val64
  FROM (SELECT *, json_extract_string(text, '$.value') AS val FROM ({OBJECT_FIELDS_SQL}) o WHERE is_obj)
)
"""
