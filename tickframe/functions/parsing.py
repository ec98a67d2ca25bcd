"""Text-to-value parsing for dirty feed cells.

All functions return Spark Columns built from built-in expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space characters of Unicode (Java's (?U)\s): ASCII space, tab,
# line feed, vertical tab, form feed, carriage return, next line, no-break
# space, ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic space.
WHITE_SPACE = (
    " \t\n\u000b\f\r\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal or exponent literal (12, -1, 0.5, .5, 5., 1e-3,
# 000123.4500), or infinity spelled inf or infinity in any case, signed or not.
# White space may surround it.
NUMBER_LITERAL = (
    rf"^[{WHITE_SPACE}]*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))[{WHITE_SPACE}]*$"
)

# ISO date-time: date, 'T' or space, hh:mm[:ss[.fraction]], optional Z or offset,
# and white space around it.
ISO_DATETIME = (
    rf"^[{WHITE_SPACE}]*" r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?" rf"[{WHITE_SPACE}]*$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c) -> Column:
    """Null for null, empty or white-space-only text; otherwise the stripped text."""
    s = strip_text(c)
    return F.when(s != "", s)


def clean_symbol(c) -> Column:
    """Trading-pair symbol: stripped of all white space at the edges, upper case."""
    return F.upper(strip_text(c))


def parse_number(c) -> Column:
    """Text to double.

    After stripping, a decimal or exponent literal or inf/infinity parses;
    anything else ('', 'NaN', 'n/a', '.', '1d', '1,234.5') is null.  A plain
    cast would accept '1d' and 'NaN', so the text is checked first.
    """
    s = _col(c)
    # A cast skips ASCII white space by itself; stripping every cell would cost more than the cast.
    value = F.coalesce(s.try_cast("double"), strip_text(s).try_cast("double"))
    return F.when(s.rlike(NUMBER_LITERAL), value)


def parse_utc_timestamp(c) -> Column:
    """ISO date-time text to a UTC timestamp; no offset means UTC; junk is null.

    Requires a time part, so a bare date or a clock time without a date does
    not parse.  The session time zone must be UTC (see ``ensure_utc``).
    """
    s = _col(c)
    return F.when(s.rlike(ISO_DATETIME), F.coalesce(F.try_to_timestamp(s), F.try_to_timestamp(strip_text(s))))
