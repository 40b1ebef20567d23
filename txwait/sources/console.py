"""Quick looks at data: bounded previews of tables and a console sink for streams.

Previews are row-capped by design (up to ``rows`` rows, in no set order);
they are for people, not for downstream jobs. The console sink is off unless
a caller starts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

PREVIEW_ROWS = 100


def preview(df: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """At most ``rows`` rows of ``df``, in no set order."""
    return df.limit(rows)


def show_preview(df: DataFrame, rows: int = PREVIEW_ROWS) -> None:
    """Print at most ``rows`` rows, untruncated."""
    df.show(rows, truncate=False)


def console_sink(stream: DataFrame, checkpoint: str, rows: int = PREVIEW_ROWS,
                 trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch of a stream (up to ``rows`` rows, untruncated) to the console."""
    w = (stream.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
         .option("checkpointLocation", checkpoint))
    return w.trigger(**(trigger or {"processingTime": "1 second"})).start()
