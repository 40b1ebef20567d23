"""Hexadecimal quantity decoding against Python integers."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txwait.functions import hexcodec as hx

HEX = re.compile(r"^0x[0-9a-fA-F]+$")


def _decode(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    out = df.select(
        "h",
        hx.gas_price_gwei(F.col("h")).alias("gwei"),
        hx.gas_price_exact_gwei(F.col("h")).alias("exact"),
        hx.value_wei_text(F.col("h")).alias("wei"),
        hx.value_eth(F.col("h")).alias("eth"),
        hx.value_eth_legacy(F.col("h")).alias("legacy"),
    )
    return {r["h"]: r for r in out.collect()}


def _legacy(n: int) -> float:
    q, r = divmod(n, 10**18)
    return float(f"{q}.{r}")


GAS_GOLDEN = {  # hex -> (truncated gwei, exact gwei)
    "0x0": (0.0, 0.0),
    "0x1dcd6500": (0.0, 0.5),
    "0x4a817c800": (20.0, 20.0),
    "0x4ddbcb100": (20.0, 20.9),
}

VALUE_GOLDEN = {  # hex -> (ether, legacy ether)
    "0x0": (0.0, 0.0),
    "0x1": (1e-18, 0.1),
    "0xb1a2bc2ec50000": (0.05, 0.5),
    "0xde0b6b3a7640000": (1.0, 1.0),
    "0xe92596fd6290000": (1.05, 1.5),
    "0x14d1120d7b160000": (1.5, 1.5),
    "0x56bc75e2d63100000": (100.0, 100.0),
}


def test_gas_price_golden(spark):
    got = _decode(spark, list(GAS_GOLDEN))
    for h, (gwei, exact) in GAS_GOLDEN.items():
        assert got[h]["gwei"] == gwei
        assert got[h]["exact"] == pytest.approx(exact, rel=1e-15)


def test_value_golden(spark):
    got = _decode(spark, list(VALUE_GOLDEN))
    for h, (eth, legacy) in VALUE_GOLDEN.items():
        assert got[h]["eth"] == pytest.approx(eth, rel=1e-15)
        assert got[h]["legacy"] == pytest.approx(legacy, rel=1e-15)
        assert got[h]["wei"] == str(int(h, 16))


@pytest.mark.parametrize("bad", ["0x", "0xzz", "", " 0x10", "0X10", "10", None, "0x1 "])
def test_invalid_hex_is_null(spark, bad):
    got = _decode(spark, [bad])[bad]
    assert got["gwei"] is None and got["wei"] is None and got["eth"] is None


def test_gas_price_bounds(spark):
    got = _decode(spark, ["0x7fffffffffffffff", "0x8000000000000000", "0x00007fffffffffffffff", "0xFFFF"])
    assert got["0x7fffffffffffffff"]["gwei"] == float((2**63 - 1) // 10**9)
    assert got["0x8000000000000000"]["gwei"] is None
    assert got["0x00007fffffffffffffff"]["gwei"] == float((2**63 - 1) // 10**9)
    assert got["0xFFFF"]["gwei"] == 0.0


def test_value_width_limit(spark):
    h64 = "0x" + "f" * 64
    h65 = "0x" + "1" + "0" * 64
    padded = "0x" + "0" * 10 + "f" * 64
    got = _decode(spark, [h64, h65, padded])
    assert got[h64]["wei"] == str(2**256 - 1)
    assert got[padded]["wei"] == str(2**256 - 1)
    assert got[h65]["wei"] is None and got[h65]["eth"] is None


hex_digits = st.integers(min_value=0, max_value=2**256 - 1).map(lambda n: format(n, "x"))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(hex_digits, st.booleans(), st.integers(0, 3)), min_size=50, max_size=300))
def test_values_match_python_integers(spark, items):
    texts = []
    for digits, upper, zeros in items:
        d = "0" * zeros + (digits.upper() if upper else digits)
        texts.append("0x" + d)
    got = _decode(spark, texts)
    for t in texts:
        n = int(t, 16)
        r = got[t]
        assert r["wei"] == str(n)
        assert r["eth"] == pytest.approx(n / 10**18, rel=1e-15, abs=0)
        assert r["legacy"] == pytest.approx(_legacy(n), rel=1e-15, abs=0)
        if n < 2**63:
            assert r["gwei"] == float(n // 10**9)
            assert r["exact"] == pytest.approx(n / 10**9, rel=1e-15)
        else:
            assert r["gwei"] is None


def test_value_is_the_nearest_double(spark):
    import random

    rng = random.Random(8)
    texts = [hex(rng.randrange(16 ** rng.randint(1, 64))) for _ in range(2000)]
    got = _decode(spark, texts)
    assert all(got[t]["eth"] == int(t, 16) / 10**18 for t in texts)


def test_trailing_newline_is_invalid(spark):
    got = _decode(spark, ["0x10\n"])["0x10\n"]
    assert got["gwei"] is None and got["wei"] is None and got["eth"] is None
