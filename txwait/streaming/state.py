"""Per-key state for the streaming operators Spark has no built-in for.

Used with ``groupBy(...).applyInPandasWithState``. Each function sees one key's
rows of a micro-batch as pandas frames (Arrow batches) and a small state
tuple; event times arrive as epoch microseconds or milliseconds computed by
Spark, so no time-zone conversion happens in Python.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

# Shipped to executors by value: they need pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEDUPE_HORIZON_MS = 10 * 60 * 1000  # copies of a hash within 10 minutes are one delivery

DEDUPE_OUTPUT = "partition int, offset long, hash string, gas_price double"
DEDUPE_STATE = "hashes array<string>, first_ms array<long>"
STATE_BUCKETS = 256  # hash buckets keyed in state; fixed, as a restarted stream must find its keys again

DUE_OUTPUT = "frame_no long, hash string, due_us long"
DUE_STATE = "frame_no array<long>, hash array<string>, due_us array<long>"


def first_copy_per_hash(key, batches, state):
    """Emit the first delivery of each hash of a hash bucket; drop copies while it is remembered.

    State is keyed by a bucket of hashes and maps each remembered hash to the
    event time of its first delivery. A hash is forgotten once the watermark
    passes that time plus the horizon, so state stays bounded; the bucket's
    timeout is set to the earliest such moment. Late first copies are still
    emitted: unlike a watermark filter, no hash is lost.
    """
    wm = state.getCurrentWatermarkMs()
    seen: dict[str, int] = {}
    if state.exists:
        hashes, firsts = state.get
        seen = {h: t for h, t in zip(hashes, firsts) if t + DEDUPE_HORIZON_MS >= wm}
    parts = [b for b in batches if len(b)]
    if parts:
        pdf = pd.concat(parts, ignore_index=True).sort_values(["_ts_ms", "partition", "offset"], kind="stable")
        firsts = pdf.drop_duplicates("hash", keep="first")
        new = firsts[~firsts["hash"].isin(seen.keys())]
        seen.update(zip(new["hash"], new["_ts_ms"].astype("int64").tolist()))
        yield new[["partition", "offset", "hash", "gas_price"]]
    if seen:
        state.update((list(seen.keys()), [int(t) for t in seen.values()]))
        state.setTimeoutTimestamp(max(min(seen.values()) + DEDUPE_HORIZON_MS, wm + 1))
    else:
        state.remove()


def release_due_lookups(key, batches, state):
    """Emit lookups whose due time has passed; hold the others until the clock reaches it."""
    columns = ["frame_no", "hash", "due_us"]
    parts = [b[columns] for b in batches if len(b)]
    if state.exists:
        parts.append(pd.DataFrame(dict(zip(columns, map(list, state.get)))))
    if not parts:
        return
    pdf = pd.concat(parts, ignore_index=True)
    now_us = state.getCurrentProcessingTimeMs() * 1000
    ready = pdf["due_us"] <= now_us
    waiting = pdf[~ready]
    if waiting.empty:
        if state.exists:
            state.remove()
    else:
        state.update(tuple(waiting[c].tolist() for c in columns))
        state.setTimeoutDuration(max(1, -(-(int(waiting["due_us"].min()) - now_us) // 1000)))
    yield pdf[ready]
