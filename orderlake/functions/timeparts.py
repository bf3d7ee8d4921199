"""Calendar and duration expressions on time-zone-free timestamps.

All timestamps in the lake are ``timestamp_ntz``: the clock reading as stored, with no zone. The
expressions here never pass through the session time zone, so results do not change with
``spark.sql.session.timeZone`` or across daylight-saving changes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(c) -> Column:
    """Day of a date or timestamp as a ``date``; NULL stays NULL."""
    return F.to_date(_col(c))


def on_days(c, days) -> Column:
    """Whether a date is one of ``days``, which may hold None; reads only those partitions of a table."""
    day = _col(c)
    return F.when(day.isNull(), F.lit(None in days)).otherwise(day.isin([d for d in days if d is not None]))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a ``date``."""
    return F.trunc(F.to_date(_col(c)), "month")


def hour_of_day(c) -> Column:
    """Hour 0-23 of the clock reading."""
    return F.hour(_col(c))


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` reading, as a long.

    Whole seconds from ``unix_timestamp`` (which reads a ``timestamp_ntz`` as UTC) plus the
    fraction of the second field; ``timestamp_diff`` and casts would pass through the session
    zone and fold readings inside a daylight-saving gap onto others.
    """
    reading = _col(c)
    fraction = F.pmod((F.extract(F.lit("SECOND"), reading) * F.lit(1_000_000)).cast("long"), F.lit(1_000_000))
    # unix_timestamp truncates toward zero, which is one second late before 1970.
    late = F.when((F.year(reading) < 1970) & (fraction > 0), F.lit(1)).otherwise(F.lit(0))
    return (F.unix_timestamp(reading) - late) * F.lit(1_000_000) + fraction


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970 of a ``timestamp_ntz`` reading, cut down to the second."""
    m = epoch_micros(c)
    return ((m - F.pmod(m, F.lit(1_000_000))).cast("decimal(20,0)") / F.lit(1_000_000)).cast("long")


def instant_of(c) -> Column:
    """The clock reading read as UTC, as a ``timestamp`` instant: what event-time features
    (watermarks, windows) need, without the session zone shifting or folding any reading."""
    return F.timestamp_micros(epoch_micros(c))


def reading_from_micros(micros) -> Column:
    """The ``timestamp_ntz`` reading that lies ``micros`` microseconds after 1970-01-01 00:00.

    Written as ``yyyy-MM-dd HH:mm:ss.ffffff`` text from integer date and time parts, then cast:
    interval arithmetic and ``make_timestamp_ntz`` go through the session zone and skip or
    repeat readings around daylight-saving changes, while text-to-``timestamp_ntz`` does not.
    """
    m = _col(micros)
    day_micros = F.lit(86_400_000_000)
    days = F.floor(m / day_micros).cast("int")
    rest = m - days.cast("long") * day_micros

    def two(x: Column, width: int = 2) -> Column:
        return F.lpad(x.cast("long").cast("string"), width, "0")

    text = F.concat(
        F.date_from_unix_date(days).cast("string"),
        F.lit(" "),
        two(F.floor(rest / F.lit(3_600_000_000))),
        F.lit(":"),
        two(F.pmod(F.floor(rest / F.lit(60_000_000)), F.lit(60))),
        F.lit(":"),
        two(F.pmod(F.floor(rest / F.lit(1_000_000)), F.lit(60))),
        F.lit("."),
        two(F.pmod(rest, F.lit(1_000_000)), 6),
    )
    return text.cast(TimestampNTZType())


def reading_of(c) -> Column:
    """Inverse of :func:`instant_of`: the UTC clock reading of an instant as ``timestamp_ntz``."""
    return reading_from_micros(F.unix_micros(_col(c)))


def whole_seconds_between(start, end) -> Column:
    """``end - start`` in seconds after cutting each reading to whole seconds.

    0.9 s to 1.1 s gives 1. Both readings go through :func:`epoch_seconds`, so the difference
    never depends on the session zone.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def is_date_or_timestamp(data_type) -> bool:
    """True for the column types a day partition can be derived from."""
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))
