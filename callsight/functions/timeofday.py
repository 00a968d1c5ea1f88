"""Text time-of-day parsing.

Call records carry the time of day as free text. A value is usable only when it
is exactly ``H:M:S`` with one or two ASCII digits per field, the hour at most 23
and minutes and seconds at most 59; surrounding spaces, fractions, ``HH:MM`` or
anything else make it unusable. Everything here is a plain Column expression, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two ASCII digits per field with the ranges built in (hour 0-23,
# minutes and seconds 0-59), anchored to the whole text (\z: no trailing newline).
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"

# One second more than the latest time of a day: the place of unusable times in an order.
DAY_SECONDS = 24 * 60 * 60


def _field(text: Column, idx: int) -> Column:
    """Field ``idx`` (0-based) of a text already known to match the pattern."""
    return F.split(text, ":", 3).getItem(idx).try_cast("int")


def is_parsable(text: Column) -> Column:
    """True when the text is a valid time of day; false for NULL."""
    return F.coalesce(text.rlike(TIME_PATTERN), F.lit(False))


def seconds_of_day(text: Column) -> Column:
    """Seconds after midnight, or NULL when the text is not a valid time."""
    secs = _field(text, 0) * 3600 + _field(text, 1) * 60 + _field(text, 2)
    return F.when(is_parsable(text), secs)


def hour_of_day(text: Column) -> Column:
    return F.when(is_parsable(text), _field(text, 0))


def format_24h(seconds: Column) -> Column:
    """``HH:MM:SS`` from seconds after midnight."""
    h = F.floor(seconds / 3600)
    m = F.floor(seconds / 60) % 60
    s = seconds % 60
    return F.when(
        seconds.isNotNull(),
        F.concat_ws(":", F.lpad(h.cast("string"), 2, "0"), F.lpad(m.cast("string"), 2, "0"),
                    F.lpad(s.cast("string"), 2, "0")))


def format_12h(seconds: Column) -> Column:
    """``hh:mm AM``/``hh:mm PM`` from seconds after midnight, seconds dropped."""
    h = F.floor(seconds / 3600).cast("int")
    m = (F.floor(seconds / 60) % 60).cast("int")
    h12 = F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12)
    suffix = F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.when(
        seconds.isNotNull(),
        F.concat(F.lpad(h12.cast("string"), 2, "0"), F.lit(":"), F.lpad(m.cast("string"), 2, "0"),
                 F.lit(" "), suffix))


# Width of the order key in characters, and bits per character code.
KEY_CHARS = 8
KEY_BITS = 4


def _char_code(c: Column) -> Column:
    """Order code of one character against the time alphabet '0'-'9' and ':'.

    0 past the end (or NUL), 1 below '0', 2-12 for '0'..':', 13 above ':'.
    """
    return (F.when((c == "") | (c == "\u0000"), F.lit(0))
            .when(c < "0", F.lit(1))
            .when(c <= ":", F.ascii(c) - 46)
            .otherwise(F.lit(13))).cast("long")


def text_order_key(text: Column) -> Column:
    """A number that orders any text against valid time texts as code-point order does.

    Valid time texts have at most eight characters, all digits or ':'. For such
    a time P and any text U: key(U) < key(P) exactly when U < P, and equal keys
    mean U >= P. So "is the smallest text of a group a valid time, and which"
    is decided with plain numeric minimums, which aggregate by hashing.
    """
    key = F.lit(0).cast("long")
    for i in range(1, KEY_CHARS + 1):
        key = key * (1 << KEY_BITS) + _char_code(F.substr(text, F.lit(i), F.lit(1)))
    return key


# Seconds of a day fit in 17 bits, below the order key.
_SECS_BITS = 17


def first_text_marks(text: Column) -> tuple[Column, Column]:
    """Per-row inputs of ``first_text_seconds``: a packed key for valid times, a key for others."""
    key = text_order_key(text)
    valid = is_parsable(text)
    packed = F.when(valid, key * (1 << _SECS_BITS) + seconds_of_day(text))
    other = F.when(text.isNotNull() & ~valid, key)
    return packed, other


def first_text_seconds(min_packed: Column, min_other: Column) -> Column:
    """Seconds of the group's smallest text when that text is a valid time, else NULL.

    ``min_packed`` and ``min_other`` are the group minimums of the two marks.
    """
    valid_key = F.shiftright(min_packed, _SECS_BITS)
    wins = min_packed.isNotNull() & (min_other.isNull() | (min_other >= valid_key))
    return F.when(wins, min_packed % (1 << _SECS_BITS))
