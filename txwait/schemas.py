"""Declared schemas of the inputs and outputs; nothing is inferred at run time."""

from pyspark.sql import types as T

# A record of the transaction topic in the shape a Kafka source gives it.
TOPIC_RECORD = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One JSON-RPC text frame of the pending-transaction subscription, as landed.
RPC_FRAME = T.StructType([
    T.StructField("frame_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("frame", T.StringType()),
])

# One saved response of the gas-price prediction service.
TRAINING_SNAPSHOT = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One document already in the search index.
INDEX_DOC = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("indexed_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

# One transaction found in a block.
MINED_TRANSACTION = T.StructType([
    T.StructField("receipt_no", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
])

# The fourteen raw transaction fields scoring knows about, in the node's names.
RAW_TX_FIELDS = (
    "blockHash", "blockNumber", "from", "gas", "gasPrice", "hash", "input",
    "nonce", "r", "s", "to", "transactionIndex", "v", "value",
)

# The five raw fields scoring uses.
USED_TX_FIELDS = ("from", "gasPrice", "hash", "to", "value")

# The scored document written to the index.
SCORED_DOC_FIELDS = ("from", "to", "hash", "value", "gas_price", "expected_time", "timestamp")

TABLE_SCHEMAS = {
    "tx_records": TOPIC_RECORD,
    "rpc_frames": RPC_FRAME,
    "training_snapshots": TRAINING_SNAPSHOT,
    "index_docs": INDEX_DOC,
    "mined_transactions": MINED_TRANSACTION,
}
