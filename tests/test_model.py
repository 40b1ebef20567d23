"""Training rows from snapshots, and the elastic-net wait model against its closed form."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from txwait.operators import model as mdl
from txwait.operators import training as tr
from txwait.schemas import TRAINING_SNAPSHOT

SIX = [(1, 30), (5, 20), (10, 12), (20, 5), (40, 2), (80, 0.5)]


def _training(spark, pairs):
    return spark.createDataFrame([(float(x), float(y)) for x, y in pairs], "gasprice double, expectedTime double")


def _closed_form(pairs, reg=0.3, alpha=0.8):
    n = len(pairs)
    xs, ys = [p[0] for p in pairs], [p[1] for p in pairs]
    mx, my = sum(xs) / n, sum(ys) / n
    sx = math.sqrt(sum((x - mx) ** 2 for x in xs) / n)
    sy = math.sqrt(sum((y - my) ** 2 for y in ys) / n)
    if sx == 0 or sy == 0:
        return 0.0, my
    z = sum((x - mx) * (y - my) for x, y in pairs) / n / sx
    slope = math.copysign(max(abs(z) - reg * alpha, 0), z) / (sx * (1 + reg * (1 - alpha) / sy))
    return slope, my - slope * mx


def test_six_row_golden_fit_and_metrics(spark):
    t = _training(spark, SIX)
    m = mdl.fit_wait_model(t)
    assert round(m.slope, 6) == -0.288671 and round(m.intercept, 6) == 19.088779
    r = mdl.in_sample_metrics(t, m).collect()[0]
    assert [round(r[c], 6) for c in ("explained_variance", "mae", "mse", "rmse")] == [
        62.081546, 6.019789, 44.798569, 6.693173]
    assert r["degrees_of_freedom"] == 4
    assert m.intercept + m.slope * 80 < 0  # unclamped negative prediction


@pytest.mark.parametrize("pairs,slope,intercept", [
    ([(1, 1), (2, 1.1), (3, 0.9), (4, 1.2)], 0.0, 1.05),
    ([(1, 2), (2, 2), (3, 2)], 0.0, 2.0),
    ([(1, 1), (1, 2), (1, 6)], 0.0, 3.0),
])
def test_degenerate_inputs(spark, pairs, slope, intercept):
    m = mdl.fit_wait_model(_training(spark, pairs))
    assert m.slope == pytest.approx(slope, abs=1e-9) and m.intercept == pytest.approx(intercept, abs=1e-9)


def test_empty_training_is_an_error(spark):
    with pytest.raises(mdl.EmptyTrainingSetError):
        mdl.fit_wait_model(_training(spark, []).limit(0))


def test_mllib_matches_closed_form_per_group(spark):
    import random

    rng = random.Random(7)
    groups = {g: [(x, 5 + 600 / (x + 10) + rng.random()) for x in (rng.uniform(0.5, 600) for _ in range(60))]
              for g in range(4)}
    rows = spark.createDataFrame([(g, float(x), float(y)) for g, ps in groups.items() for x, y in ps],
                                 "g int, gasprice double, expectedTime double")
    fits = {r["g"]: r for r in mdl.closed_form_fit(rows, ["g"], "gasprice", "expectedTime").collect()}
    for g, ps in groups.items():
        slope, intercept = _closed_form(ps)
        assert fits[g]["slope"] == pytest.approx(slope, rel=1e-9)
        assert fits[g]["intercept"] == pytest.approx(intercept, rel=1e-9)
        m = mdl.fit_wait_model(rows.filter(f"g = {g}"))
        assert m.slope == pytest.approx(slope, rel=1e-6) and m.intercept == pytest.approx(intercept, rel=1e-6)


def test_model_save_and_load(spark, tmp_path):
    m = mdl.fit_wait_model(_training(spark, SIX), save_to=str(tmp_path / "m"))
    back = mdl.load_wait_model(str(tmp_path / "m"))
    assert back.slope == pytest.approx(m.slope) and back.intercept == pytest.approx(m.intercept)


def _snapshots(spark, items):
    t0 = dt.datetime(2026, 10, 5, 1)
    rows = [(sid, t0 + dt.timedelta(hours=h), status, body) for sid, h, status, body in items]
    return spark.createDataFrame(rows, TRAINING_SNAPSHOT)


def test_snapshot_elements_and_rejects(spark):
    body = json.dumps([
        {"gasprice": 1.5, "expectedTime": 60, "hashpower_pct": 1},
        {"gasprice": "2.5", "expectedTime": " 40 "},
        {"gasprice": None, "expectedTime": 3},
        {"expectedTime": 3},
        {"gasprice": "abc", "expectedTime": 3},
        {"gasprice": 2, "expectedTime": "NaN"},
        {"gasprice": True, "expectedTime": 3},
        [1, 2],
        {"gasprice": "abc"},
        {"gasprice": 4, "expectedTime": 9999},
    ])
    snaps = _snapshots(spark, [(1, 0, 200, body), (2, 1, 429, ""), (3, 2, 200, "<html>"), (4, 3, 200, "[]"),
                               (5, 4, 200, '{"error":"x"}')])
    rows = {r["row_no"]: r for r in tr.training_rows(snaps).collect()}
    assert sorted(rows) == [0, 1, 9]
    assert rows[1]["gasprice"] == 2.5 and rows[1]["expected_time"] == 40.0 and rows[9]["expected_time"] == 9999.0
    rej = {(r["snapshot_id"], r["row_no"]): r["reason"] for r in tr.training_rejects(snaps).collect()}
    assert rej == {
        (1, 2): "missing_field", (1, 3): "missing_field", (1, 4): "not_numeric", (1, 5): "not_numeric",
        (1, 6): "not_numeric", (1, 7): "not_object", (1, 8): "not_numeric",
        (2, None): "http_status", (3, None): "bad_body", (5, None): "bad_body",
    }
    q = {r["snapshot_id"]: r for r in tr.snapshot_quality(snaps).collect()}
    assert (q[1]["elements"], q[1]["valid"], q[1]["rejected"], q[1]["usable"]) == (10, 3, 7, True)
    assert q[2]["elements"] is None and q[2]["rejected"] is None and q[2]["usable"] is False
    assert (q[4]["elements"], q[4]["valid"], q[4]["usable"]) == (0, 0, False)
    assert tr.default_snapshot_id(snaps) == 1


def test_default_snapshot_is_latest_usable(spark):
    good = json.dumps([{"gasprice": 1, "expectedTime": 2}])
    snaps = _snapshots(spark, [(10, 0, 200, good), (11, 5, 200, good), (12, 9, 500, good), (13, 5, 200, good)])
    assert tr.default_snapshot_id(snaps) == 13
    with pytest.raises(tr.NoUsableSnapshotError):
        tr.default_snapshot_id(_snapshots(spark, [(1, 0, 503, good)]))
    assert tr.read_training_table(snaps, 10).count() == 1


def test_snapshot_model_drift_follows_per_snapshot_fits(spark, small_dir):
    from txwait.plans import training as jobs

    fits = jobs.fit_model_per_snapshot(spark, small_dir).toPandas().sort_values(["fetched_at", "snapshot_id"])
    drift = jobs.snapshot_model_drift(spark, small_dir).toPandas().sort_values(["fetched_at", "snapshot_id"])
    assert list(drift["snapshot_id"]) == list(fits["snapshot_id"])
    assert pd_isnull(drift["previous_snapshot_id"].iloc[0])
    for i in range(1, len(fits)):
        assert drift["previous_snapshot_id"].iloc[i] == fits["snapshot_id"].iloc[i - 1]
        assert drift["slope_change"].iloc[i] == pytest.approx(fits["slope"].iloc[i] - fits["slope"].iloc[i - 1])


def pd_isnull(v) -> bool:
    import pandas as pd

    return bool(pd.isnull(v))


def test_only_the_newest_usable_body_is_parsed(spark, monkeypatch):
    good = json.dumps([{"gasprice": 1, "expectedTime": 2}])
    parsed = []
    elements = tr.snapshot_elements

    def counting(snapshots):
        parsed.append(sorted(r["snapshot_id"] for r in snapshots.select("snapshot_id").collect()))
        return elements(snapshots)

    monkeypatch.setattr(tr, "snapshot_elements", counting)
    usable = _snapshots(spark, [(i, i % 50, 200, good) for i in range(50)])
    assert tr.default_snapshot_id(usable) == 49 and parsed == [[49]]
    parsed.clear()
    newest_bad = _snapshots(spark, [(i, i % 50, 200, good if i < 45 else "[]") for i in range(50)])
    assert tr.default_snapshot_id(newest_bad) == 44 and parsed == [[49], [47, 48], [43, 44, 45, 46]]
