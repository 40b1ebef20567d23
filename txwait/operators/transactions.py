"""From topic records to decoded transactions.

A topic record's value is one transaction as JSON text in the node's raw
format. Fields are read **by name** from a variant, never by position, so
extra fields (``type``, ``chainId``, ``accessList``) or a different key order
change nothing. A record is accepted when it is a JSON object with a string
``hash``, a gas price below 2^63 wei and a transfer value of at most 256 bits;
every other record goes to the rejects with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwait.functions import hexcodec as hx
from txwait.functions import jsonvalue as js
from txwait.schemas import RAW_TX_FIELDS, USED_TX_FIELDS

DECODED_COLUMNS = ("partition", "offset", "from", "to", "hash", "value", "gas_price")

# Reasons a record is rejected, in the order they are checked.
REJECT_REASONS = ("null_value", "not_object", "missing_hash", "bad_gas_price", "bad_value")


class RejectedRecordError(ValueError):
    """Raised by strict decoding when a record cannot be decoded."""


def message_values(records: DataFrame) -> DataFrame:
    """Drop the record key; keep partition, offset and the message text unchanged."""
    return records.select("partition", "offset", F.col("value").cast("string").alias("value"))


def _with_variant(records: DataFrame, text_col: str = "value") -> DataFrame:
    return js.parse_once(records, text_col, "_v")


def parse_transactions(records: DataFrame) -> DataFrame:
    """The fourteen raw fields as text, read by name, plus ``corrupt_record``.

    A value that is null, empty, invalid JSON or not an object gives null
    fields and keeps its text in ``corrupt_record``.
    """
    df = _with_variant(records)
    obj = js.is_object(F.col("_v"))
    fields = [F.when(obj, js.as_text(js.field(F.col("_v"), f))).alias(f) for f in RAW_TX_FIELDS]
    return df.select(
        "partition", "offset", *fields,
        F.when(~obj, F.col("value")).alias("corrupt_record"),
    )


def prune_transactions(records: DataFrame) -> DataFrame:
    """The five fields scoring uses, as text, for records that parse as an object."""
    df = _with_variant(records).filter(js.is_object(F.col("_v")))
    return df.select(
        "partition", "offset", *[js.as_text(js.field(F.col("_v"), f)).alias(f) for f in USED_TX_FIELDS]
    )


def decode_object(v: Column, text: Column | None, exact_gwei: bool = False,
                  legacy_value: bool = False) -> list[Column]:
    """Decoded columns plus ``reject_reason`` for a parsed transaction variant ``v``.

    ``text`` is the original JSON text (to tell a null record from bad JSON);
    None when ``v`` comes from inside another document.
    Returns columns: from, to, hash, value, gas_price, mined, reject_reason.
    """
    hash_v = js.field(v, "hash")
    gas_text = js.as_text(js.field(v, "gasPrice"))
    value_text = js.as_text(js.field(v, "value"))
    gas = hx.gas_price_exact_gwei(gas_text) if exact_gwei else hx.gas_price_gwei(gas_text)
    value = hx.value_eth_legacy(value_text) if legacy_value else hx.value_eth(value_text)
    block = js.field(v, "blockNumber")
    is_null = text.isNull() if text is not None else F.lit(False)
    # Only cheap checks decide acceptance, so filtering on the reason never
    # evaluates the decoding itself.
    reason = (
        F.when(is_null, F.lit("null_value"))
        .when(~js.is_object(v), F.lit("not_object"))
        .when(~js.is_string(hash_v), F.lit("missing_hash"))
        .when(~hx.gas_price_is_valid(gas_text), F.lit("bad_gas_price"))
        .when(~hx.value_is_valid(value_text), F.lit("bad_value"))
    )
    return [
        js.as_text(js.field(v, "from")).alias("from"),
        js.as_text(js.field(v, "to")).alias("to"),
        js.as_text(hash_v).alias("hash"),
        value.alias("value"),
        gas.alias("gas_price"),
        (block.isNotNull() & ~F.is_variant_null(block)).alias("mined"),
        reason.alias("reject_reason"),
    ]


def decode_records(records: DataFrame, exact_gwei: bool = False, legacy_value: bool = False,
                   keep: tuple[str, ...] = ("timestamp",), raw: tuple[str, ...] = ()) -> DataFrame:
    """Every record with its decoded columns and ``reject_reason`` (null when accepted).

    ``keep`` names extra record columns to carry along (the record timestamp by
    default), ``raw`` extra transaction fields, as text. The JSON text is parsed
    exactly once per record.
    """
    df = _with_variant(records).withColumnRenamed("value", "value_text_")
    return df.select(
        "partition", "offset", *keep, "value_text_", *[js.as_text(js.field(F.col("_v"), f)).alias(f) for f in raw],
        *decode_object(F.col("_v"), F.col("value_text_"), exact_gwei, legacy_value),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted rows of ``decode_records``."""
    return decoded.filter(F.col("reject_reason").isNull())


def decode_transactions(records: DataFrame, exact_gwei: bool = False,
                        legacy_value: bool = False) -> DataFrame:
    """One row per accepted record, repeats kept: partition, offset, from, to, hash, value, gas_price."""
    return accepted(decode_records(records, exact_gwei, legacy_value, keep=())).select(*DECODED_COLUMNS)


def transaction_rejects(records: DataFrame) -> DataFrame:
    """One row per record that cannot be decoded: partition, offset, value text and reason."""
    d = decode_records(records, keep=())
    return d.filter(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", F.col("value_text_").alias("value"), F.col("reject_reason").alias("reason")
    )


def strict_decode_transactions(records: DataFrame) -> DataFrame:
    """Decode, failing the run on the first rejected record (before any output exists).

    Raises RejectedRecordError naming the partition, offset and reason.
    """
    first = transaction_rejects(records).orderBy("partition", "offset").select(
        "partition", "offset", "reason").limit(1).collect()
    if first:
        r = first[0]
        raise RejectedRecordError(
            f"record partition={r['partition']} offset={r['offset']} rejected: {r['reason']}"
        )
    return decode_transactions(records)
