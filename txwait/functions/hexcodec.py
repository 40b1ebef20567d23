"""Decoding of Ethereum ``0x`` hexadecimal quantities with native column expressions.

Everything here is plain Catalyst arithmetic, so it stays inside whole-stage
code generation; no Python runs per row.

* Gas prices are signed 64-bit wei amounts: valid only below 2^63.
* Transfer values are unbounded in the node's format; we accept up to 64
  significant hex digits (256 bits). Ether is the nearest double; the exact
  integer wei is available as decimal text, and the legacy ether encoding is
  read from that text.

Exact wide decoding: the hex digits are cut into 15-digit limbs (60 bits each,
so every limb fits a ``decimal(19,0)``). The number is
``sum_k limb_k * 2^(60k)``. Each power ``2^(60k)`` is written in base 10^18
(constants computed below from the rule), the products are summed per base
10^18 position in ``decimal(38,0)`` and carries are propagated. Every partial
sum stays below 5 * 2^60 * 10^18 < 10^37, and every carry below 2^63, so
neither decimal overflow nor the wrap of ``div`` can occur.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_PATTERN = r"^0x[0-9a-fA-F]+\z"  # prefix required, either case of digits, no spaces
GWEI = 10**9  # wei per gwei
ETHER = 10**18  # wei per ether
MAX_VALUE_DIGITS = 64  # significant hex digits of a 256-bit quantity

_LIMB_HEX = 15  # hex digits per input limb (60 bits)
_LIMBS = 5  # 5 * 15 = 75 >= 64 digits
_BASE = 10**18  # output limb base
_OUT_LIMBS = 5  # 10^90 > 2^256


def _base_digits(n: int) -> list[int]:
    """Little-endian base-10^18 digits of n, padded to the output width."""
    out = []
    for _ in range(_OUT_LIMBS):
        out.append(n % _BASE)
        n //= _BASE
    assert n == 0
    return out


# 2^(60k) in base 10^18, for each input limb k (least significant first).
_POWERS = [_base_digits(1 << (4 * _LIMB_HEX * k)) for k in range(_LIMBS)]


def significant_digits(hex_text: Column) -> Column:
    """Lower-case hex digits after the ``0x`` prefix with leading zeros removed ('' for zero).

    Only meaningful where ``hex_text`` matches HEX_PATTERN.
    """
    return F.ltrim(F.lower(F.substring(hex_text, 3, 1 << 30)), F.lit("0"))


def is_hex(hex_text: Column) -> Column:
    """True when the text is a prefixed hexadecimal quantity (null input gives false)."""
    return F.coalesce(hex_text.rlike(HEX_PATTERN), F.lit(False))


def _unsigned_decimal_text(digits: Column) -> Column:
    """Decimal text of at most 15 hex digits ('' counts as zero)."""
    return F.conv(F.when(F.length(digits) == 0, F.lit("0")).otherwise(digits), 16, 10)


# ---------------------------------------------------------------- gas price


def gas_price_is_valid(hex_text: Column) -> Column:
    """Valid gas price: prefixed hex whose integer is below 2^63 (cheap: regex and length only)."""
    d = significant_digits(hex_text)
    n = F.length(d)
    fits = (n < 16) | ((n == 16) & (F.substring(d, 1, 1) < F.lit("8")))
    return is_hex(hex_text) & fits


def long_quantity(hex_text: Column) -> Column:
    """A quantity such as a gas price in wei or a nonce as bigint; null unless valid hex below 2^63."""
    d = significant_digits(hex_text)
    return F.when(gas_price_is_valid(hex_text), _unsigned_decimal_text(d).cast("bigint"))


def gas_price_gwei(hex_text: Column) -> Column:
    """Whole gwei, the fraction truncated, as a double (20.9 gwei gives 20.0)."""
    return F.call_function("div", long_quantity(hex_text), F.lit(GWEI)).cast("double")


def gas_price_exact_gwei(hex_text: Column) -> Column:
    """Gwei with the fraction kept, the nearest double of wei / 10^9."""
    wei = long_quantity(hex_text).cast("decimal(20,0)")
    return (wei / F.lit(GWEI).cast("decimal(10,0)")).cast("double")


# ---------------------------------------------------------------- value


def value_is_valid(hex_text: Column) -> Column:
    """Valid transfer value: prefixed hex with at most 64 significant digits."""
    return is_hex(hex_text) & (F.length(significant_digits(hex_text)) <= MAX_VALUE_DIGITS)


def _two_limb_wei(digits: Column) -> Column:
    """The number of up to 30 hex digits as ``decimal(38,0)``."""
    padded = F.lpad(digits, 2 * _LIMB_HEX, "0")
    high, low = (F.conv(F.substring(padded, start, _LIMB_HEX), 16, 10).cast("decimal(19,0)") for start in (1, _LIMB_HEX + 1))
    return (high * F.lit(1 << 60).cast("decimal(19,0)") + low).cast("decimal(38,0)")


def _wide_decimal_limbs(digits: Column) -> list[Column]:
    """Up to 75 hex digits as decimal text cut into limbs of 18 digits, the highest first (with leading zeros)."""
    padded = F.lpad(digits, _LIMBS * _LIMB_HEX, "0")
    width = _LIMBS * _LIMB_HEX
    limbs = [
        F.conv(F.substring(padded, width - _LIMB_HEX * (k + 1) + 1, _LIMB_HEX), 16, 10)
        .cast("decimal(19,0)")
        for k in range(_LIMBS)
    ]
    base = F.lit(_BASE).cast("decimal(19,0)")
    out = []
    carry = None
    for j in range(_OUT_LIMBS):
        terms = [
            limbs[k] * F.lit(_POWERS[k][j]).cast("decimal(19,0)")
            for k in range(_LIMBS)
            if _POWERS[k][j]
        ]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        if carry is not None:
            total = total + carry.cast("decimal(19,0)")
        total = total.cast("decimal(38,0)")
        out.append(F.pmod(total, base).cast("decimal(19,0)").cast("string"))
        carry = F.call_function("div", total, base)
    return [out[-1]] + [F.lpad(o, 18, "0") for o in reversed(out[:-1])]


def value_wei_text(hex_text: Column) -> Column:
    """Exact wei as decimal text without leading zeros ('0' for zero); null if invalid.

    Up to 15 digits use ``conv`` directly, up to 30 digits two 60-bit limbs in
    ``decimal(38,0)``, and up to 64 digits the base-10^18 limb sum.
    """
    d = significant_digits(hex_text)
    n = F.length(d)
    wide = F.regexp_replace(F.concat(*_wide_decimal_limbs(d)), r"^0+(?=.)", "")
    text = (
        F.when(n <= 15, _unsigned_decimal_text(d))
        .when(n <= 30, _two_limb_wei(d).cast("string"))
        .otherwise(wide)
    )
    return F.when(value_is_valid(hex_text), text)


def _split_ether(wei_text: Column) -> tuple[Column, Column]:
    """Quotient and 18-digit zero-padded remainder of wei by 10^18, as text."""
    width = F.greatest(F.length(wei_text), F.lit(19))
    padded = F.lpad(wei_text, width, "0")
    whole = padded.substr(F.lit(1), width - 18)
    frac = padded.substr(width - 17, F.lit(18))
    return whole, frac


def legacy_ether_from_wei_text(wei_text: Column) -> Column:
    """The legacy encoding: quotient '.' remainder, the remainder *not* zero-padded.

    1 wei reads as 0.1 and 1.05 ether as 1.5; correct only when the remainder
    is zero or at least 10^17.
    """
    whole, frac = _split_ether(wei_text)
    unpadded = F.ltrim(frac, F.lit("0"))
    unpadded = F.when(F.length(unpadded) == 0, F.lit("0")).otherwise(unpadded)
    return F.concat(whole, F.lit("."), unpadded).cast("double")


def value_eth(hex_text: Column) -> Column:
    """Transfer value in ether as the nearest double; null if invalid.

    Up to 13 hex digits wei is an exact double, so one division rounds
    correctly. Longer values are written as exact decimal text, whose last 18
    digits are the fraction, and read as a double. The text is put together
    without naming any part twice, which keeps the generated code small.
    """
    d = significant_digits(hex_text)
    n = F.length(d)
    small = _unsigned_decimal_text(d).cast("bigint").cast("double") / F.lit(float(ETHER))
    wei, ether = _two_limb_wei(d), F.lit(ETHER).cast("decimal(19,0)")
    medium = F.concat(F.call_function("div", wei, ether).cast("string"), F.lit("."),
                      F.lpad(F.pmod(wei, ether).cast("decimal(19,0)").cast("string"), 18, "0"))
    *whole, fraction = _wide_decimal_limbs(d)
    text = F.when(n <= 30, medium).otherwise(F.concat(*whole, F.lit("."), fraction))
    return F.when(value_is_valid(hex_text), F.when(n <= 13, small).otherwise(text.cast("double")))


def value_eth_legacy(hex_text: Column) -> Column:
    """Transfer value in ether with the unpadded-remainder legacy decoding."""
    return legacy_ether_from_wei_text(value_wei_text(hex_text))
