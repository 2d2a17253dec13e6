"""Time arithmetic on epoch microseconds, so that no result depends on the session's time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UNDATED = "undated"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_TENTH_SECOND = SECOND // 10


def epoch_micros(moment: datetime) -> int:
    """Microseconds since the epoch. A datetime without a zone is taken as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return (aware - _EPOCH) // timedelta(microseconds=1)


def utc_datetime(moment: datetime | int) -> datetime:
    """An instant, or epoch microseconds, as a UTC datetime without a zone; the nearest one if it is out of range."""
    micros = epoch_micros(moment) if isinstance(moment, datetime) else moment
    within = min(max(micros, epoch_micros(datetime.min)), epoch_micros(datetime.max))
    return _EPOCH.replace(tzinfo=None) + timedelta(microseconds=within)


def timestamp_literal(moment: datetime | int) -> Column:
    """A timestamp literal, from a datetime or from epoch microseconds."""
    micros = epoch_micros(moment) if isinstance(moment, datetime) else moment
    return F.timestamp_micros(F.lit(micros))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``; negative if the end comes first."""
    return F.unix_micros(end) - F.unix_micros(start)


def epoch_seconds(time: Column | str) -> Column:
    """Fractional seconds since the epoch."""
    return F.unix_micros(time) / float(SECOND)


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer division that rounds down, also below zero."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_slot(time: Column | str, width: int) -> Column:
    """The number of the ``width``-microsecond slot, counted from the epoch, that holds ``time``."""
    return floor_div(F.unix_micros(time), width)


def slot_start(time: Column | str, width: int) -> Column:
    """``time`` rounded down to a multiple of ``width`` microseconds."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_day(time: Column | str) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(time_slot(time, DAY).cast("int"))


def day_label(time: Column | str) -> Column:
    """The UTC date as ``YYYY-MM-DD``, or ``undated`` for a null time."""
    return F.coalesce(utc_day(time).cast("string"), F.lit(UNDATED))


def local_day(time: Column | str, zone: str) -> Column:
    """The date that the clocks of ``zone`` show at an instant."""
    return utc_day(F.from_utc_timestamp(time, zone))


def day_start(day: Column | str, zone: Column | str) -> Column:
    """The first instant of a date in ``zone``, even where a clock change skips midnight."""
    return F.to_utc_timestamp(
        F.timestamp_micros(F.unix_date(day).cast("long") * DAY), zone
    )


def format_local_time(time: Column | str, zone: Column | str) -> Column:
    """What the clocks of ``zone`` show, as ``YYYY-MM-DD HH:MM:SS``."""
    seconds = time_slot(F.from_utc_timestamp(time, zone), SECOND)
    return F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")


def age_seconds(observed: Column | str, as_of: Column | str) -> Column:
    """Seconds from ``observed`` to ``as_of``, at least 0, to one decimal; null without a time.

    Documents round the exact binary value of the age, so 0.15 (stored a little low) gives 0.1 and
    0.45 (a little high) gives 0.5. ``round`` and ``bround`` both go by the printed digits instead.
    The two only differ halfway between tenths, where the sign of ``20 * age - (2 * tenths + 1)``
    decides. Splitting 20 into 16 + 4 keeps every step of that sum exact in doubles.
    """
    elapsed = micros_between(observed, as_of)
    tenths = F.call_function("div", elapsed, F.lit(_TENTH_SECOND))
    beyond_half = elapsed % _TENTH_SECOND - _TENTH_SECOND // 2
    age = elapsed / float(SECOND)
    excess = (age * 16 - (tenths * 2 + 1)) + age * 4
    rounds_up = (
        F.when(beyond_half != 0, beyond_half > 0)
        .when(excess != 0, excess > 0)
        .otherwise(tenths % 2 == 1)
    )
    return F.when(elapsed <= 0, 0.0).otherwise((tenths + rounds_up.cast("long")) / 10.0)
