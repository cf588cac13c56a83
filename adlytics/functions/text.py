"""String expressions with the semantics the log jobs depend on.

Everything here builds a JVM-side ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Java's notion of whitespace (Character.isWhitespace): tab to carriage return,
# the four information separators, and every Unicode space separator except the
# no-break spaces U+00A0, U+2007 and U+202F. U+3000 therefore counts as blank.
_NON_WHITESPACE = r"\P{javaWhitespace}"


def not_blank(c: Column) -> Column:
    """True when the string has a character that is not whitespace; NULL is blank."""
    return F.coalesce(c.rlike(_NON_WHITESPACE), F.lit(False))


def is_blank(c: Column) -> Column:
    """True for NULL or a string made only of whitespace."""
    return ~not_blank(c)


def split_keep_inner(c: Column, delimiter: str) -> Column:
    """Split like Java's one-argument ``String.split``.

    Every delimiter splits and inner empty pieces stay, but trailing empty
    pieces are removed: ``''`` gives ``['']``, delimiters alone give ``[]``
    and ``'a,,b,,'`` gives ``['a', '', 'b']``. NULL stays NULL.
    """
    esc = "\\" + delimiter if delimiter in r".|$^*+?()[]{}\\" else delimiter
    stripped = F.regexp_replace(c, rf"(?:{esc})+\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when((c != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def split_all(c: Column, delimiter: str) -> Column:
    """Split on every delimiter, keeping all empty pieces, trailing ones included."""
    esc = "\\" + delimiter if delimiter in r".|$^*+?()[]{}\\" else delimiter
    return F.split(c, esc, -1)


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length`` counts it.

    Characters outside the Basic Multilingual Plane (most emoji) count 2.
    """
    return (F.octet_length(F.encode(c, "UTF-16BE")) / F.lit(2)).cast("int")
