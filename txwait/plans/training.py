"""Jobs that turn saved prediction responses into training rows and a fitted wait model."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwait.operators import model as mdl
from txwait.operators import training as tr
from txwait.sources.console import PREVIEW_ROWS, preview
from txwait.sources.tables import read_back, read_table
from txwait.workspace import run_dir

def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved responses of a data folder."""
    return read_table(spark, data_dir, "training_snapshots")


def read_training_table(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """row_no, gasprice, expectedTime of one snapshot (the latest usable one by default)."""
    return tr.read_training_table(snapshots(spark, data_dir), snapshot_id)


def training_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed fetches, unreadable bodies and invalid elements, with reasons."""
    return tr.training_rejects(snapshots(spark, data_dir))


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: elements, valid and rejected elements, usable or not."""
    return tr.snapshot_quality(snapshots(spark, data_dir))


def ingest_training_snapshots(spark: SparkSession, data_dir: str, rows_path: str | None = None,
                              rejects_path: str | None = None) -> DataFrame:
    """Validated training rows of every readable snapshot, written as a table, rejects alongside.

    ``rows_path`` and ``rejects_path`` are new Parquet tables (defaults: a
    fresh folder under the checkpoint folder). Returns the rows written.
    """
    if rows_path is None or rejects_path is None:
        base = run_dir(spark, "training-rows")
        rows_path = rows_path or posixpath.join(base, "rows")
        rejects_path = rejects_path or posixpath.join(base, "rejects")
    s = snapshots(spark, data_dir)
    tr.training_rejects(s).write.parquet(rejects_path)
    rows = tr.training_rows(s)
    rows.write.parquet(rows_path)
    return read_back(rows_path, rows)


def preview_training_table(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` rows of the default training table for a quick look, in no set order."""
    return preview(read_training_table(spark, data_dir), n)


def assemble_features(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """row_no, the one-element feature vector gas_price (as an array) and expectedTime."""
    t = read_training_table(spark, data_dir, snapshot_id)
    return mdl.features_as_arrays(mdl.assemble_features(t)).select("row_no", "gas_price", "expectedTime")


def wait_model(spark: SparkSession, data_dir: str, snapshot_id: int | None = None,
               save_to: str | None = None) -> tuple[int, mdl.WaitModel]:
    """The snapshot used and the wait model fitted on it.

    Each call looks for the latest usable snapshot anew; jobs that share a model pass it on.
    """
    s = snapshots(spark, data_dir)
    sid = tr.default_snapshot_id(s) if snapshot_id is None else snapshot_id
    return sid, mdl.fit_wait_model(tr.read_training_table(s, sid), save_to=save_to)


def fit_wait_model(spark: SparkSession, data_dir: str, snapshot_id: int | None = None,
                   model_path: str | None = None) -> DataFrame:
    """slope and intercept of the wait model; the MLlib model is saved to ``model_path``.

    Without ``model_path`` it is saved in a fresh folder under the checkpoint folder.
    """
    path = model_path or posixpath.join(run_dir(spark, "wait-model"), "model")
    _, m = wait_model(spark, data_dir, snapshot_id, save_to=path)
    return m.to_frame(spark)


def model_metrics(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """In-sample explained variance, degrees of freedom, MAE, MSE and RMSE."""
    sid, m = wait_model(spark, data_dir, snapshot_id)
    return mdl.in_sample_metrics(read_training_table(spark, data_dir, sid), m)


def training_predictions(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Each training row with the model's prediction and residual."""
    sid, m = wait_model(spark, data_dir, snapshot_id)
    t = read_training_table(spark, data_dir, sid)
    return t.withColumn("prediction", m.predict(F.col("gasprice"))).withColumn(
        "residual", F.col("expectedTime") - F.col("prediction"))


def train_wait_model(spark: SparkSession, data_dir: str, snapshot_id: int | None = None,
                     model_path: str | None = None, report_path: str | None = None,
                     rejects_path: str | None = None) -> DataFrame:
    """Fit on one snapshot and report n_rows, slope, intercept and the in-sample metrics.

    The MLlib model goes to ``model_path``, the one-row report to
    ``report_path`` (JSON) and the snapshot's invalid elements to
    ``rejects_path`` (defaults: a fresh folder under the checkpoint folder).
    Raises NoUsableSnapshotError, or EmptyTrainingSetError for a chosen
    snapshot without valid elements.
    """
    s = snapshots(spark, data_dir)
    sid = tr.default_snapshot_id(s) if snapshot_id is None else snapshot_id
    s = s.filter(F.col("snapshot_id") == F.lit(sid))
    # the body is parsed once and kept for its rejects, the fit and the metrics
    elements = tr.snapshot_elements(s).persist()
    try:
        base = run_dir(spark, "wait-model")
        rejects_path = rejects_path or posixpath.join(base, "rejects")
        report_path = report_path or posixpath.join(base, "report")
        tr.rejects_of(s, elements).write.parquet(rejects_path)
        path = model_path or posixpath.join(base, "model")
        training = tr.read_training_table(s, sid, elements)
        m = mdl.fit_wait_model(training, save_to=path)
        metrics = mdl.in_sample_metrics(training, m).first().asDict()
    finally:
        elements.unpersist()
    report = spark.createDataFrame(
        [(sid, m.n_rows, m.slope, m.intercept, metrics["explained_variance"], metrics["degrees_of_freedom"],
          metrics["mae"], metrics["mse"], metrics["rmse"])],
        "snapshot_id bigint, n_rows bigint, slope double, intercept double, explained_variance double, "
        "degrees_of_freedom bigint, mae double, mse double, rmse double")
    report.write.json(report_path)
    return report


def fit_model_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wait model fitted separately on every usable snapshot, with its in-sample errors.

    One grouped aggregation gives every snapshot's closed-form fit; a second
    pass over the rows gives MAE and RMSE. No per-snapshot loop on the driver.
    """
    rows = tr.training_rows(snapshots(spark, data_dir))
    fits = mdl.closed_form_fit(rows, ["snapshot_id", "fetched_at"], "gasprice", "expected_time")
    err = rows.join(fits.select("snapshot_id", "slope", "intercept"), "snapshot_id").withColumn(
        "_e", F.col("expected_time") - (F.col("intercept") + F.col("slope") * F.col("gasprice")))
    stats = err.groupBy("snapshot_id").agg(
        F.avg(F.abs("_e")).alias("mae"), F.sqrt(F.avg(F.col("_e") ** 2)).alias("rmse"))
    return fits.join(stats, "snapshot_id").select(
        "snapshot_id", "fetched_at", F.col("n_rows").cast("bigint"), "slope", "intercept", "mae", "rmse")



def snapshot_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the fitted line moves from one usable snapshot to the next, in fetch order.

    One row per usable snapshot: its fit, the previous snapshot's id, and the
    change of slope, intercept and of the predicted wait at the day's median
    training price. The window runs over the per-snapshot fits (one row per
    fetch), not over training rows; the median is one number.
    """
    fits = fit_model_per_snapshot(spark, data_dir)
    rows = tr.training_rows(snapshots(spark, data_dir))
    median = rows.agg(F.percentile_approx("gasprice", 0.5).alias("p")).first()["p"]
    p = F.lit(float(median) if median is not None else 0.0)
    w = Window.orderBy("fetched_at", "snapshot_id")

    def previous(c: str):
        return F.lag(c).over(w)

    return fits.select(
        "snapshot_id", "fetched_at", "slope", "intercept",
        previous("snapshot_id").alias("previous_snapshot_id"),
        (F.col("slope") - previous("slope")).alias("slope_change"),
        (F.col("intercept") - previous("intercept")).alias("intercept_change"),
        ((F.col("intercept") + F.col("slope") * p)
         - (previous("intercept") + previous("slope") * p)).alias("wait_change_at_median_price"),
    )


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs above return (tables as views).

SNAPSHOT_ELEMENTS_SQL = r"""
WITH readable AS (
  SELECT snapshot_id, fetched_at, body FROM training_snapshots
  WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
), elements AS (
  SELECT snapshot_id, fetched_at, CAST(i AS INTEGER) AS row_no, json_extract(body, '$[' || i || ']') AS el
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM readable)
), typed AS (
  SELECT *, json_type(el) = 'OBJECT' AS is_obj,
         json_type(el, '$.gasprice') AS gp_t, json_type(el, '$.expectedTime') AS et_t,
         json_extract_string(el, '$.gasprice') AS gp_s, json_extract_string(el, '$.expectedTime') AS et_s
  FROM elements
), nums AS (
  SELECT *,
    CASE WHEN gp_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(gp_s AS DOUBLE)
         WHEN gp_t = 'VARCHAR' AND regexp_full_match(gp_s, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(gp_s) AS DOUBLE) END AS gp,
    CASE WHEN et_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(et_s AS DOUBLE)
         WHEN et_t = 'VARCHAR' AND regexp_full_match(et_s, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(et_s) AS DOUBLE) END AS et
  FROM typed
)
SELECT snapshot_id, fetched_at, row_no,
  CASE WHEN isfinite(gp) THEN gp END AS gasprice, CASE WHEN isfinite(et) THEN et END AS expected_time,
  CASE WHEN NOT is_obj THEN 'not_object'
       WHEN coalesce(gp_t, 'NULL') = 'NULL' THEN 'missing_field'
       WHEN gp IS NULL OR NOT isfinite(gp) THEN 'not_numeric'
       WHEN coalesce(et_t, 'NULL') = 'NULL' THEN 'missing_field'
       WHEN et IS NULL OR NOT isfinite(et) THEN 'not_numeric' END AS reason
FROM nums
"""

INGEST_TRAINING_SNAPSHOTS_SQL = f"""
SELECT snapshot_id, fetched_at, row_no, gasprice, expected_time
FROM ({SNAPSHOT_ELEMENTS_SQL}) e WHERE reason IS NULL
"""

TRAINING_REJECTS_SQL = f"""
SELECT snapshot_id, CAST(NULL AS INTEGER) AS row_no,
       CASE WHEN http_status <> 200 THEN 'http_status' ELSE 'bad_body' END AS reason
FROM training_snapshots
WHERE http_status <> 200 OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'ARRAY'
UNION ALL
SELECT snapshot_id, row_no, reason FROM ({SNAPSHOT_ELEMENTS_SQL}) e WHERE reason IS NOT NULL
"""

SNAPSHOT_QUALITY_SQL = f"""
SELECT s.snapshot_id, s.fetched_at, s.http_status,
  CASE WHEN s.http_status = 200 AND coalesce(json_valid(s.body), false) AND json_type(s.body) = 'ARRAY'
       THEN CAST(json_array_length(s.body) AS BIGINT) END AS elements,
  coalesce(v.valid, 0) AS valid,
  CASE WHEN s.http_status = 200 AND coalesce(json_valid(s.body), false) AND json_type(s.body) = 'ARRAY'
       THEN CAST(json_array_length(s.body) AS BIGINT) - coalesce(v.valid, 0) END AS rejected,
  coalesce(s.http_status = 200 AND coalesce(json_valid(s.body), false) AND json_type(s.body) = 'ARRAY'
           AND coalesce(v.valid, 0) >= 1, false) AS usable
FROM training_snapshots s
LEFT JOIN (SELECT snapshot_id, count(*) FILTER (WHERE reason IS NULL) AS valid
           FROM ({SNAPSHOT_ELEMENTS_SQL}) e GROUP BY snapshot_id) v USING (snapshot_id)
"""

FIT_MODEL_PER_SNAPSHOT_SQL = f"""
WITH rows AS ({INGEST_TRAINING_SNAPSHOTS_SQL}),
stats AS (
  SELECT snapshot_id, fetched_at, count(*) AS n_rows, avg(gasprice) AS mx, avg(expected_time) AS my,
         stddev_pop(gasprice) AS sx, stddev_pop(expected_time) AS sy,
         covar_pop(gasprice, expected_time) AS cxy
  FROM rows GROUP BY snapshot_id, fetched_at
), fits AS (
  SELECT *, CASE WHEN sx = 0 OR sy = 0 THEN 0.0
                 ELSE sign(cxy / sx) * greatest(abs(cxy / sx) - 0.24, 0) / (sx * (1 + 0.06 / sy)) END AS slope
  FROM stats
)
SELECT f.snapshot_id, f.fetched_at, f.n_rows, f.slope, f.my - f.slope * f.mx AS intercept,
       avg(abs(r.expected_time - (f.my - f.slope * f.mx + f.slope * r.gasprice))) AS mae,
       sqrt(avg(pow(r.expected_time - (f.my - f.slope * f.mx + f.slope * r.gasprice), 2))) AS rmse
FROM fits f JOIN rows r USING (snapshot_id)
GROUP BY f.snapshot_id, f.fetched_at, f.n_rows, f.slope, f.mx, f.my
"""

DEFAULT_TRAINING_TABLE_SQL = f"""
SELECT row_no, gasprice, expected_time AS "expectedTime"
FROM ({INGEST_TRAINING_SNAPSHOTS_SQL}) r
WHERE snapshot_id = (
  SELECT snapshot_id FROM ({INGEST_TRAINING_SNAPSHOTS_SQL}) u
  GROUP BY snapshot_id, fetched_at ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1)
"""

READ_TRAINING_TABLE_SQL = DEFAULT_TRAINING_TABLE_SQL

ASSEMBLE_FEATURES_SQL = f"""
SELECT row_no, [gasprice] AS gas_price, "expectedTime" FROM ({DEFAULT_TRAINING_TABLE_SQL}) t
"""

WAIT_MODEL_SQL = f"""
SELECT n_rows, slope, my - slope * mx AS intercept FROM (
  SELECT count(*) AS n_rows, avg(gasprice) AS mx, avg("expectedTime") AS my,
    CASE WHEN stddev_pop(gasprice) = 0 OR stddev_pop("expectedTime") = 0 THEN 0.0
         ELSE sign(covar_pop(gasprice, "expectedTime") / stddev_pop(gasprice))
              * greatest(abs(covar_pop(gasprice, "expectedTime") / stddev_pop(gasprice)) - 0.24, 0)
              / (stddev_pop(gasprice) * (1 + 0.06 / stddev_pop("expectedTime"))) END AS slope
  FROM ({DEFAULT_TRAINING_TABLE_SQL}) t
)
"""

FIT_WAIT_MODEL_SQL = f"SELECT slope, intercept FROM ({WAIT_MODEL_SQL}) m"

TRAINING_PREDICTIONS_SQL = f"""
SELECT row_no, gasprice, "expectedTime", m.intercept + m.slope * gasprice AS prediction,
       "expectedTime" - (m.intercept + m.slope * gasprice) AS residual
FROM ({DEFAULT_TRAINING_TABLE_SQL}) t, ({WAIT_MODEL_SQL}) m
"""

MODEL_METRICS_SQL = f"""
SELECT avg(pow(prediction - (SELECT avg("expectedTime") FROM ({DEFAULT_TRAINING_TABLE_SQL}) y), 2)) AS explained_variance,
       count(*) - 2 AS degrees_of_freedom, avg(abs(residual)) AS mae, avg(pow(residual, 2)) AS mse,
       sqrt(avg(pow(residual, 2))) AS rmse
FROM ({TRAINING_PREDICTIONS_SQL}) p
"""

TRAIN_WAIT_MODEL_SQL = f"""
SELECT (SELECT snapshot_id FROM ({INGEST_TRAINING_SNAPSHOTS_SQL}) u
        GROUP BY snapshot_id, fetched_at ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1) AS snapshot_id,
       m.n_rows, m.slope, m.intercept, e.*
FROM ({WAIT_MODEL_SQL}) m, ({MODEL_METRICS_SQL}) e
"""
