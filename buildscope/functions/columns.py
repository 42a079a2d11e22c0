"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_US_PER_S = 1_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def duration_micros(start, end) -> Column:
    """Microseconds from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(ts) -> Column:
    """Microseconds from 1970 to a timestamp without zone."""
    return duration_micros(F.to_timestamp_ntz(F.lit(_EPOCH)), ts)


def from_micros(micros) -> Column:
    """Timestamp without zone so many microseconds after 1970; exact inverse of ``epoch_micros``."""
    return F.timestamp_add("MICROSECOND", _c(micros), F.to_timestamp_ntz(F.lit(_EPOCH)))


def duration_seconds(start, end) -> Column:
    """Fractional seconds from ``start`` to ``end`` as a double."""
    return duration_micros(start, end) / F.lit(float(_US_PER_S))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for integral a and positive integral b."""
    return ((a - F.pmod(a, b)).cast("decimal(38,0)") / b).cast("long")


def success_rate(ok, failed) -> Column:
    """Percentage of passed among finished runs, one decimal, 0.0 if none.

    Rounded half away from zero on the exact quotient: 23 of 80 is 28.8.
    Computed in integers, so no binary fraction can tip a half.
    """
    ok, failed = _c(ok).cast("long"), _c(failed).cast("long")
    n = ok + failed
    tenths = _floor_div(ok * 2000 + n, F.greatest(n * 2, F.lit(1).cast("long")))
    return F.when(n > 0, tenths.cast("double") / F.lit(10.0)).otherwise(F.lit(0.0))


def round_half_away(numerator, denominator) -> Column:
    """round(numerator / denominator) with halves away from zero, exactly.

    ``numerator`` may be a wide decimal sum; ``denominator`` is a positive
    integer.  Returns a long.
    """
    num = _c(numerator).cast("decimal(38,0)")
    den = _c(denominator).cast("decimal(38,0)")
    mag = (F.abs(num) * 2 + den).cast("decimal(38,0)")
    q = F.floor(mag / (den * 2))
    # floor of an exact decimal quotient can be off only when the quotient is
    # an integer minus less than the division's precision; correct with a
    # multiply-back check.
    q = F.when(q * (den * 2) > mag, q - 1).otherwise(q)
    q = F.when((q + 1) * (den * 2) <= mag, q + 1).otherwise(q)
    return (F.signum(num).cast("long") * q.cast("long")).cast("long")


def mean_seconds_rounded(sum_micros, count) -> Column:
    """Mean of microsecond durations in whole seconds, halves away from zero."""
    return round_half_away(sum_micros, _c(count).cast("decimal(38,0)") * _US_PER_S)


def seconds_round_half_up(micros) -> Column:
    """Whole seconds of a microsecond span, nearest, halves toward +infinity."""
    return _floor_div(_c(micros) * 2 + _US_PER_S, F.lit(2 * _US_PER_S).cast("long"))


def day_key(ts) -> Column:
    """Calendar day of a timestamp as text YYYY-MM-DD."""
    return F.date_format(F.to_date(_c(ts)), "yyyy-MM-dd")


def hour_of(ts: Column) -> Column:
    """Start of the hour of a timestamp without zone, whatever the session's time zone."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.extract(F.lit("SECOND"), ts))


def since_days(ts, as_of: str, n: int) -> Column:
    """True when ``ts`` is at or after midnight ``n`` days before ``as_of``."""
    start = F.date_sub(F.to_date(F.lit(as_of)), n).cast("timestamp_ntz")
    return _c(ts) >= start


def branch_of(ref) -> Column:
    """Branch of a push ref: the first ``refs/heads/`` removed once.

    ``refs/tags/v1`` passes through; a null or empty ref gives ``main``.
    """
    ref = _c(ref)
    stripped = F.regexp_replace(ref, r"(?s)^(.*?)refs/heads/", "$1")
    return F.when(ref.isNull() | (ref == ""), F.lit("main")).otherwise(stripped)


def short_sha(sha, n: int) -> Column:
    """First ``n`` characters; shorter values whole, null stays null."""
    return F.substring(_c(sha), 1, n)


def or_default(col, fallback) -> Column:
    """``fallback`` when the value is null or the empty string."""
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.coalesce(F.nullif(_c(col), F.lit("")), fb)


def format_duration(seconds) -> Column:
    """``<minutes>m <seconds>s`` without hours or padding; 3700 is 61m 40s.

    Null for null or negative input.
    """
    s = _c(seconds).cast("long")
    text = F.format_string("%dm %ds", F.floor(s / 60).cast("long"), F.pmod(s, F.lit(60)))
    return F.when(s.isNull() | (s < 0), F.lit(None).cast("string")).otherwise(text)


def health_band(rate) -> Column:
    """good at 80.0 or more, warn at 60.0 or more, else bad."""
    r = _c(rate)
    return (F.when(r >= 80.0, "good").when(r >= 60.0, "warn")
            .when(r.isNotNull(), "bad"))


# JavaScript's white space (String.prototype.trim): tab, LF, VT, FF, CR, space,
# no-break space, ogham space mark, en quad through hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space and the byte order mark.
JS_BLANK_PATTERN = ("^[\\u0009\\u000A\\u000B\\u000C\\u000D\\u0020\\u00A0\\u1680"
                    "\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF]*$")


def is_js_blank(text) -> Column:
    """True when the text is empty or only JavaScript white space."""
    return _c(text).rlike(JS_BLANK_PATTERN)


def _xor_pad_hex(key_hex: Column, pad: int) -> Column:
    """Hex of each key byte XOR ``pad`` (key given as 128 hex characters)."""
    pairs = F.regexp_extract_all(key_hex, F.lit("([0-9A-Fa-f]{2})"), 1)
    xored = F.transform(
        pairs,
        lambda h: F.lpad(F.hex(F.conv(h, 16, 10).cast("int").bitwiseXOR(F.lit(pad))), 2, "0"))
    return F.array_join(xored, "")


def hmac_pads(secret) -> tuple[Column, Column]:
    """Inner and outer HMAC-SHA256 pads (binary) of a text secret.

    Keys longer than the 64-byte block are hashed first; the key is then
    zero-padded to 64 bytes and XORed with 0x36 and 0x5c (RFC 2104).
    Compute once per secret, before joining to the messages.
    """
    key_bin = _c(secret).cast("binary")
    key_hex = F.when(F.length(key_bin) > 64, F.upper(F.sha2(key_bin, 256))) \
        .otherwise(F.hex(key_bin))
    key_hex = F.rpad(key_hex, 128, "0")
    return F.unhex(_xor_pad_hex(key_hex, 0x36)), F.unhex(_xor_pad_hex(key_hex, 0x5C))


def hmac_sha256_hex(ipad, opad, message) -> Column:
    """Lower-case hex HMAC-SHA256 of binary ``message`` from precomputed pads."""
    inner = F.unhex(F.sha2(F.concat(_c(ipad), _c(message)), 256))
    return F.sha2(F.concat(_c(opad), inner), 256)


def payload_signature(secret, body) -> Column:
    """``sha256=`` + hex HMAC-SHA256 of the UTF-8 body under the text secret."""
    ipad, opad = hmac_pads(secret)
    return F.concat(F.lit("sha256="), hmac_sha256_hex(ipad, opad, _c(body).cast("binary")))
