"""From saved prediction-service responses to validated training rows.

Each snapshot body should be a JSON array of objects carrying ``gasprice``
(gwei) and ``expectedTime`` (the wait, the label). Failed fetches, bodies that
are not arrays and elements without a usable number are set aside with a
reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwait.functions import jsonvalue as js

# A number written as text: optional sign, digits with optional fraction, optional exponent.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


class NoUsableSnapshotError(ValueError):
    """No snapshot has a successful fetch with at least one valid training element."""


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def numeric_value(v: Column) -> Column:
    """A JSON number, or a string holding a finite number, as a double; else null."""
    text = js.as_text(v)
    return _finite(
        F.when(js.is_number(v), F.try_variant_get(v, "$", "double"))
        .when(js.is_string(v) & text.rlike(NUMERIC_TEXT), F.trim(text).cast("double"))
    )


def _missing(x: Column) -> Column:
    return x.isNull() | F.is_variant_null(x)


def _element_reason(e: Column, gp: Column, et: Column, gp_num: Column, et_num: Column) -> Column:
    return (
        F.when(~js.is_object(e), F.lit("not_object"))
        .when(_missing(gp), F.lit("missing_field"))
        .when(gp_num.isNull(), F.lit("not_numeric"))
        .when(_missing(et), F.lit("missing_field"))
        .when(et_num.isNull(), F.lit("not_numeric"))
    )


def snapshot_status(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: whether it was fetched and its body is an array, with the parsed array."""
    body = js.parse("body")
    arr = F.try_variant_get(body, "$", "array<variant>")
    return snapshots.select(
        "snapshot_id", "fetched_at", "http_status",
        F.when(F.col("http_status") == 200, arr).alias("_elements"),
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("http_status").isNull() | arr.isNull(), F.lit("bad_body")).alias("snapshot_reason"),
    )


def snapshot_elements(snapshots: DataFrame) -> DataFrame:
    """One row per array element of every readable snapshot, with its validity.

    Columns: snapshot_id, fetched_at, row_no (0-based), gasprice, expected_time,
    reason (null when the element is valid).
    """
    st = snapshot_status(snapshots).filter(F.col("snapshot_reason").isNull())
    ex = st.select("snapshot_id", "fetched_at", F.posexplode("_elements").alias("row_no", "_e"))
    e = F.col("_e")
    gp, et = js.field(e, "gasprice"), js.field(e, "expectedTime")
    gp_num, et_num = numeric_value(gp), numeric_value(et)
    return ex.select(
        "snapshot_id", "fetched_at", F.col("row_no").cast("int").alias("row_no"),
        gp_num.alias("gasprice"), et_num.alias("expected_time"),
        _element_reason(e, gp, et, gp_num, et_num).alias("reason"),
    )


def valid_rows(elements: DataFrame) -> DataFrame:
    """The valid elements of ``snapshot_elements`` output as training rows."""
    return elements.filter(F.col("reason").isNull()).select(
        "snapshot_id", "fetched_at", "row_no", "gasprice", "expected_time")


def training_rows(snapshots: DataFrame) -> DataFrame:
    """Valid training rows of every readable snapshot, repeats and outliers kept."""
    return valid_rows(snapshot_elements(snapshots))


def rejects_of(snapshots: DataFrame, elements: DataFrame) -> DataFrame:
    """Rejects from the snapshots and their already computed elements."""
    bad_snapshots = snapshot_status(snapshots).filter(F.col("snapshot_reason").isNotNull()).select(
        "snapshot_id", F.lit(None).cast("int").alias("row_no"), F.col("snapshot_reason").alias("reason"))
    bad_elements = elements.filter(F.col("reason").isNotNull()).select("snapshot_id", "row_no", "reason")
    return bad_snapshots.unionByName(bad_elements)


def training_rejects(snapshots: DataFrame) -> DataFrame:
    """Failed fetches and unreadable bodies (row_no null), and invalid elements with their position."""
    return rejects_of(snapshots, snapshot_elements(snapshots))


def snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: element count, valid and rejected elements, and whether it is usable."""
    st = snapshot_status(snapshots)
    el = snapshot_elements(snapshots).groupBy("snapshot_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"))
    elements = F.when(F.col("_elements").isNotNull(), F.size("_elements").cast("bigint"))
    return (
        st.join(el, "snapshot_id", "left")
        .select(
            "snapshot_id", "fetched_at", "http_status",
            elements.alias("elements"),
            F.coalesce(F.col("valid"), F.lit(0)).cast("bigint").alias("valid"),
        )
        .withColumn("rejected", F.col("elements") - F.col("valid"))
        .withColumn("usable", F.coalesce(
            (F.col("http_status") == 200) & F.col("elements").isNotNull() & (F.col("valid") >= 1),
            F.lit(False)))
    )


def default_snapshot_id(snapshots: DataFrame) -> int:
    """The usable snapshot with the latest fetch time (ties: larger id).

    Looks from the newest successful fetch backwards and parses only the bodies
    it looks at: one, then the next two, four and so on, up to 1,024 at a time.
    Raises NoUsableSnapshotError when there is none.
    """
    fetched = snapshots.filter("http_status = 200").select("snapshot_id", "fetched_at").orderBy(
        F.col("fetched_at").desc_nulls_last(), F.col("snapshot_id").desc())
    passed, size = 0, 1
    while newest := [r["snapshot_id"] for r in fetched.offset(passed).limit(size).collect()]:
        usable = valid_rows(snapshot_elements(snapshots.filter(F.col("snapshot_id").isin(newest))))
        found = {r["snapshot_id"] for r in usable.select("snapshot_id").distinct().collect()}
        for snapshot_id in newest:
            if snapshot_id in found:
                return int(snapshot_id)
        passed, size = passed + size, min(2 * size, 1024)
    raise NoUsableSnapshotError(
        "no usable training snapshot: every fetch failed, or no body holds a valid "
        "(gasprice, expectedTime) element")


def read_training_table(snapshots: DataFrame, snapshot_id: int | None = None,
                        elements: DataFrame | None = None) -> DataFrame:
    """The training table of one snapshot: row_no, gasprice, expectedTime (doubles).

    Without ``snapshot_id`` the latest usable snapshot is taken. ``elements``
    is ``snapshot_elements(snapshots)`` when already computed.
    """
    sid = default_snapshot_id(snapshots) if snapshot_id is None else snapshot_id
    el = (snapshot_elements(snapshots.filter(F.col("snapshot_id") == F.lit(sid))) if elements is None
          else elements.filter(F.col("snapshot_id") == F.lit(sid)))
    return valid_rows(el).select("row_no", "gasprice", F.col("expected_time").alias("expectedTime"))
