"""Column expressions that type raw text strictly.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.  A value that does not have the
expected shape becomes null instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.timeparts import parse_utc

# Patterns end with \z: a dollar sign would let a final line break through.
# A plain decimal: optional sign, digits, and at most two fraction digits.
PLAIN_DECIMAL_2 = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
# The two accepted order time layouts: 'yyyy-MM-dd HH:mm:ss' and ISO with a Z.
ORDER_TS_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ORDER_TS_ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# Token separators of the classic word count: space, tab, LF, CR, form feed.
WORD_SEPARATORS = "[ \t\n\r\f]+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_decimal(c: str | Column, precision: int, scale: int = 2) -> Column:
    """Read trimmed text as a decimal with at most ``scale`` fraction digits.

    Null when the text is null, not a plain decimal, or out of range.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(PLAIN_DECIMAL_2), t.try_cast(f"decimal({precision},{scale})"))


def order_timestamp(c: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ssZ' as UTC; else null."""
    t = F.trim(col_of(c))
    return (F.when(t.rlike(ORDER_TS_SPACE), parse_utc(t, "yyyy-MM-dd HH:mm:ss"))
            .when(t.rlike(ORDER_TS_ISO_Z), parse_utc(t, "yyyy-MM-dd'T'HH:mm:ss'Z'")))


def reasons(*checks: tuple[Column, str]) -> Column:
    """An array of the labels whose failure condition is true (null counts as failed)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(True)), F.lit(label))
                                     for bad, label in checks]))


def tokens(c: str | Column) -> Column:
    """Whitespace tokens of a text, keeping case, punctuation and Unicode.

    Splits on space, tab, line feed, carriage return and form feed only;
    empty pieces (from leading separators) are dropped.  Null text gives an
    empty array.
    """
    parts = F.split(F.coalesce(col_of(c), F.lit("")), WORD_SEPARATORS)
    return F.filter(parts, lambda s: F.length(s) > 0)
