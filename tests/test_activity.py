"""Summaries over decoded transactions, checked against brute-force pandas versions."""

from __future__ import annotations

import json
import random

import pandas as pd
import pytest

from conftest import records_frame
from txwait.operators import activity as act
from txwait.operators import resolve as rs
from txwait.operators import topic_health as th

# Addresses and hashes are made up for the test.
SENDERS = ["0xHot"] * 30 + [f"0xs{i}" for i in range(40)] + [None]


def _values(n=400, seed=3):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        h = f"0x{rng.randrange(320):04x}"  # ~20% repeated hashes
        tx = {"from": rng.choice(SENDERS), "hash": h.upper() if rng.random() < 0.1 else h,
              "gasPrice": hex(rng.randrange(0, 80) * 10**9 + rng.randrange(10**9)),
              "value": hex(rng.randrange(10**20)), "blockNumber": "0x1" if rng.random() < 0.05 else None}
        if rng.random() < 0.2:
            tx["to"] = None
        else:
            tx["to"] = rng.choice(["0xC1", "0xc1", "0xc2"] + [f"0xr{i}" for i in range(10)])
        out.append(json.dumps(tx))
    out += [None, "{", json.dumps({"hash": None})]
    return out


@pytest.fixture(scope="module")
def decoded(spark):
    recs = records_frame(spark, _values(), step_s=7)
    return act.accepted_with_time(recs)


@pytest.fixture(scope="module")
def pdf(decoded):
    return decoded.toPandas()


def _unique(pdf):
    p = pdf.assign(h=pdf["hash"].str.lower()).sort_values(["timestamp", "partition", "offset"])
    first = p.drop_duplicates("h", keep="first").sort_values("h").reset_index(drop=True)
    first["deliveries"] = p.groupby("h").size().sort_index().values
    return first


def test_dedupe_by_hash(decoded, pdf):
    got = act.dedupe_by_hash(decoded).toPandas().set_index("hash").sort_index()
    exp = _unique(pdf).set_index("h").sort_index()
    assert list(got.index) == list(exp.index)
    assert (got["offset"] == exp["offset"]).all() and (got["deliveries"] == exp["deliveries"]).all()


def test_sender_activity_and_top_senders(decoded, pdf):
    u = act.dedupe_by_hash(decoded)
    got = act.sender_activity(u).toPandas()
    exp_u = _unique(pdf)
    exp = exp_u.assign(sender=exp_u["from"].str.lower()).groupby("sender", dropna=False).agg(
        txs=("h", "size"), total_value=("value", "sum"), max_gas_price=("gas_price", "max"))
    g = got.set_index("sender")
    for s, row in exp.iterrows():
        key = None if pd.isna(s) else s
        assert g.loc[key, "txs"] == row["txs"]
        assert g.loc[key, "total_value"] == pytest.approx(row["total_value"])
    top = act.top_senders(u).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    ranked = exp.reset_index().dropna(subset=["sender"]).sort_values(["txs", "sender"], ascending=[False, True])
    assert [r["sender"] for r in top] == list(ranked["sender"][:10])
    rec = act.top_recipients(u).collect()
    assert rec[0]["recipient"] == "0xc1"


def test_histogram_hourly_and_creations(decoded, pdf):
    u = act.dedupe_by_hash(decoded)
    exp = _unique(pdf)
    hist = {r["band_gwei"]: r["txs"] for r in act.gas_price_histogram(u).collect()}
    assert hist == (exp["gas_price"] // 5 * 5).value_counts().to_dict()
    assert act.contract_creations(u).count() == int(exp["to"].isna().sum())
    assert sum(r["txs"] for r in act.hourly_gas_price_stats(u).collect()) == len(exp)


def test_approximations_within_bounds(decoded, pdf):
    u = act.dedupe_by_hash(decoded)
    exp = _unique(pdf)
    n = len(exp)
    ranks = exp["gas_price"].sort_values().reset_index(drop=True)
    for r in act.approx_gas_price_quantiles(u).collect():
        lo, hi = r["q"] * n - 0.01 * n, r["q"] * n + 0.01 * n
        positions = [i + 1 for i, v in enumerate(ranks) if v == r["gas_price"]]
        assert positions and min(positions) <= hi + 1 and max(positions) >= lo - 1
    senders = act.approx_distinct_senders(decoded).first()["senders"]
    assert senders == pytest.approx(pdf["from"].dropna().str.lower().nunique(), rel=0.03)


def test_approx_top_senders_heavy_hitters(decoded, pdf):
    n = len(pdf)
    counts = pdf["from"].str.lower().value_counts()
    got = {r["sender"]: r["records"] for r in act.approx_top_senders(decoded).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got and abs(got[s] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert s not in got


def test_sample_is_reproducible(decoded):
    a = sorted(r["offset"] for r in act.sample_transactions(decoded, 0.3, seed=5).collect())
    b = sorted(r["offset"] for r in act.sample_transactions(decoded, 0.3, seed=5).collect())
    assert a == b and 0 < len(a) < decoded.count()


def test_sample_does_not_depend_on_how_the_input_is_split(decoded):
    samples = [act.sample_transactions(decoded.repartition(n), 0.3, seed=5).select("partition", "offset").collect() for n in (1, 2, 7)]
    assert sorted(samples[0]) == sorted(samples[1]) == sorted(samples[2])


def test_late_records_against_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for p in range(3):
        vals = [json.dumps({"hash": f"0x{p}{i}"}) for i in range(120)]
        recs = records_frame(spark, vals, partition=p, start_offset=1000 * p, step_s=60).toPandas()
        rows.append(recs)
    pdf = pd.concat(rows)
    late_idx = rng.sample(range(len(pdf)), 25)
    pdf.iloc[late_idx, pdf.columns.get_loc("timestamp")] -= pd.Timedelta(minutes=45)
    recs = spark.createDataFrame(pdf, records_frame(spark, []).schema)
    got = {(r["partition"], r["offset"]): r["lateness_seconds"] for r in th.late_records(recs, chunk=16).collect()}
    exp = {}
    for p, g in pdf.sort_values("offset").groupby("partition"):
        m = g["timestamp"].cummax().shift(1)
        lateness = (m - g["timestamp"]).dt.total_seconds()
        for off, lat in zip(g["offset"], lateness):
            if lat > 600:
                exp[(p, off)] = lat
    assert got == pytest.approx(exp)
    summary = {r["partition"]: r for r in th.partition_offset_summary(recs, chunk=16).collect()}
    assert sum(r["late"] for r in summary.values()) == len(exp)
    assert all(r["missing"] == 0 and r["records"] == 120 for r in summary.values())


def test_resolve_unresolved_and_latency(spark):
    from conftest import frames_frame

    frames = frames_frame(spark, [
        '{"params":{"result":"0xAA"}}', '{"params":{"result":"0xbb"}}', '{"params":{"result":"0xaa"}}',
        '{"id":1,"result":{"hash":"0xaa","gasPrice":"0x1","value":"0x1"}}', '{"params":{"result":"0xcc"}}',
    ], step_s=10)
    recs = records_frame(spark, [json.dumps({"hash": "0xaa", "gasPrice": "0x4a817c800", "value": "0x0", "from": "0xf"}),
                                 json.dumps({"hash": "0xAA", "gasPrice": "0x0", "value": "0x0"}),
                                 json.dumps({"hash": "0xbb", "gasPrice": "0x", "value": "0x0"})])
    u = act.dedupe_by_hash(act.accepted_with_time(recs))
    res = sorted((r["frame_no"], r["hash"], r["gas_price"]) for r in rs.resolve_announced_hashes(frames, u).collect())
    assert res == [(1, "0xAA", 20.0), (3, "0xaa", 20.0)]
    un = {r["hash"]: r["announcements"] for r in rs.unresolved_hashes(frames, recs).collect()}
    assert un == {"0xcc": 1}
    lat = rs.lookup_latency(frames).collect()
    assert [(r["hash"], r["latency_seconds"]) for r in lat] == [("0xaa", 30.0)]
    rep = rs.announcement_repeats(frames).collect()
    assert [(r["hash"], r["announcements"]) for r in rep] == [("0xaa", 2)]


def test_approx_hourly_distinct_hashes_within_bound(decoded, pdf):
    got = {r["hour"]: r["hashes"] for r in act.approx_hourly_distinct_hashes(decoded).collect()}
    p = pdf.assign(hour=pdf["timestamp"].dt.floor("h"), h=pdf["hash"].str.lower())
    exp = p.groupby("hour")["h"].nunique().to_dict()
    assert set(got) == {h.to_pydatetime() for h in exp}
    for hour, n in exp.items():
        assert got[hour.to_pydatetime()] == pytest.approx(n, rel=0.03)


def test_sample_size_within_binomial_bound(decoded):
    import math

    n = decoded.count()
    for f in (0.01, 0.1, 0.5):
        k = act.sample_transactions(decoded, f, seed=7).count()
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
