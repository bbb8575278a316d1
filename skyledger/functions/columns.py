"""Column expressions: time conversions, ratios, keys and encodings.

Conversions here never depend on the session time zone: wall-clock departure
times are TIMESTAMP_NTZ and are moved to and from epoch milliseconds with
calendar arithmetic, not casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wallclock_from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds read as a UTC wall-clock time (TIMESTAMP_NTZ)."""
    return F.timestamp_add("MILLISECOND", col_of(ms), F.expr(_EPOCH_NTZ))


def wallclock_to_epoch_ms(ts: Column | str) -> Column:
    """A wall-clock TIMESTAMP_NTZ as epoch milliseconds, reading it as UTC."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), col_of(ts))


def instant_from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as an instant (TIMESTAMP)."""
    return F.timestamp_millis(col_of(ms))


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """numerator / denominator as a double rounded half-up; null when the denominator is 0."""
    ratio = F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))
    return F.round(ratio, places)


def joined_key(*cols: Column | str) -> Column:
    """Values joined by '#', the textual key of composite rows (e.g. ``flight_id#client_id``)."""
    return F.concat_ws("#", *[col_of(c).cast("string") for c in cols])


def ledger_datetime(ts: Column | str) -> Column:
    """Wall-clock time as ``yyyy-MM-ddTHH:mm``, with ``:ss`` only when seconds are not zero."""
    t = col_of(ts)
    return F.when(F.second(t) == 0, F.date_format(t, "yyyy-MM-dd'T'HH:mm")).otherwise(
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    )


def parse_ledger_datetime(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` with optional ``:ss``; null when it does not parse."""
    return _parse_ntz(col_of(text))


def _parse_ntz(t: Column) -> Column:
    # Parse as a UTC instant, then read the instant back as wall-clock time, so
    # the result is the same in every session time zone; bad text gives null.
    instant = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm[:ss]X"))
    return wallclock_from_epoch_ms(F.unix_millis(instant))


def status_from_op(op: Column | str) -> Column:
    """PRESENT unless the newest event deleted the key."""
    return F.when(col_of(op) == "d", F.lit("DELETED")).otherwise(F.lit("PRESENT"))
