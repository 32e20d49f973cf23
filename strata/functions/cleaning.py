"""Column parsers and cleaners for raw text landed by upstream systems.

All functions take and return ``Column`` objects and use only built-in Spark
expressions, so they stay inside whole-stage code generation and work with ANSI
mode on: every conversion uses a ``try_`` form and yields NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer with an optional fraction that is cut off: ' 12.7 ' -> 12, '123.0' -> 123.
_INT_WITH_FRACTION = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Text without control characters or spaces, which a cast would trim away.
_SOLID = r"^[^\x00-\x20]*\z"
# Year-month-day with one- or two-digit month and day.
_LOOSE_ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Year-month-day with exactly two-digit month and day.
_STRICT_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces only (tabs and other whitespace stay)."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces; text that is then empty becomes NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def parse_int(c: Column | str) -> Column:
    """Trimmed text as a 32-bit integer; a trailing fraction is cut, anything else is NULL.

    ``' 7 '`` -> 7, ``'12.7'`` -> 12, ``'123.0'`` -> 123, ``'n/a'`` -> NULL, out of range -> NULL.
    """
    digits = F.regexp_extract(trim_spaces(c), _INT_WITH_FRACTION, 1)
    return _try_cast(F.nullif(digits, F.lit("")), "int")


def parse_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Trimmed text with every ``$`` removed, as a decimal rounded half up.

    ``'$12'`` and ``'12$'`` -> 12.00, ``'1.005'`` -> 1.01; ``'1,200'``, ``'free'`` and values
    too large for the precision -> NULL.
    """
    cleaned = F.replace(trim_spaces(c), F.lit("$"), F.lit(""))
    return F.when(cleaned.rlike(_SOLID), _try_cast(cleaned, f"decimal({precision},{scale})"))


def parse_date_loose(c: Column | str) -> Column:
    """Trimmed ``year-month-day`` text with one- or two-digit month and day, else NULL."""
    t = trim_spaces(c)
    # Once the text has this exact shape, a plain cast reads it (and rejects impossible days)
    # without a date-pattern formatter.
    return F.when(t.rlike(_LOOSE_ISO_DATE), t.try_cast("date"))


def parse_date_strict(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text with two-digit month and day (untrimmed), else NULL."""
    t = _col(c)
    return F.when(t.rlike(_STRICT_ISO_DATE), t.try_cast("date"))


def split_full_name(c: Column | str) -> tuple[Column, Column]:
    """Split a full name on each single space, untrimmed, into (first_name, last_name).

    The last piece is the surname and the other pieces joined by spaces the first name;
    a single piece is the first name with a NULL surname.  ``'Ann Lee '`` gives
    (``'Ann Lee'``, ``''``); NULL gives (NULL, NULL).
    """
    pieces = F.split(_col(c), " ", -1)
    n = F.size(pieces)
    first = F.when(n == 1, pieces.getItem(0)).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), n - 1), " ")
    )
    last = F.when(n > 1, F.element_at(pieces, -1))
    return (F.when(_col(c).isNotNull(), first), F.when(_col(c).isNotNull(), last))


def concat_with_space(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; a NULL part counts as empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def years_crossed(start: Column | str, end: Column | str) -> Column:
    """Calendar-year boundaries crossed between two dates (``year(end) - year(start)``)."""
    return F.year(_col(end)) - F.year(_col(start))


def band(c: Column | str, cuts: list[tuple[float, str]], default: str) -> Column:
    """Label a value by the first cut it exceeds (``value > cut``); NULL and the rest get ``default``."""
    x = _col(c)
    expr = None
    for cut, label in cuts:
        expr = F.when(x > F.lit(cut), F.lit(label)) if expr is None else expr.when(x > F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
