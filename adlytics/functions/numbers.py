"""Lenient numeric parsing: Java's integer and double grammars, 0 on any failure.

Spark's own casts are close but not equal to Java's parsers: ``try_cast``
accepts ``' 12'`` as an int and ``'nan'`` or ``'inf'`` as doubles, and rejects
full-width digits. These expressions put a grammar guard in front of the cast so
the result equals ``Integer.parseInt`` / ``Double.parseDouble`` with a zero
default, while staying inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Decimal digit characters outside ASCII that Java's Integer.parseInt accepts,
# mapped to their ASCII digit: Arabic-Indic, extended Arabic-Indic, Devanagari
# and full-width digits.
_UNICODE_DIGITS = "٠١٢٣٤٥٦٧٨٩" "۰۱۲۳۴۵۶۷۸۹" "०१२३४५६७८९" "０１２３４５６７８９"
_ASCII_DIGITS = "0123456789" * 4

# \z is the very end of the text; $ would also match before a final line end.
_INT_GRAMMAR = r"^[+-]?[0-9]+\z"

# Java's decimal floating-point literal after String.trim(): optional sign, then
# NaN, Infinity, or digits with an optional fraction and exponent and an
# optional f/F/d/D suffix.
_DOUBLE_GRAMMAR = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*\z"
)


def int_ok(c: Column) -> Column:
    """True when Java's ``Integer.parseInt`` would accept the text (range included)."""
    return _int_value(c).isNotNull()


def _int_value(c: Column) -> Column:
    digits = F.translate(c, _UNICODE_DIGITS, _ASCII_DIGITS)
    return F.when(digits.rlike(_INT_GRAMMAR), digits.try_cast("int"))


def int_or_zero(c: Column) -> Column:
    """Parse a 32-bit integer by Java's rules; 0 when it does not parse."""
    return F.coalesce(_int_value(c), F.lit(0)).cast("int")


# Characters Java's String.trim() removes: everything up to U+0020.
_JAVA_TRIM_CHARS = "".join(chr(i) for i in range(0x21))


# A hexadecimal one: sign, 0x, digits with an optional fraction, then a binary
# exponent that can't be left out.
_HEX_GRAMMAR = (
    r"^[\x00-\x20]*([+-]?)0[xX](?=\.?[0-9a-fA-F])([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?[\x00-\x20]*\z"
)


def _hex_value(c: Column) -> Column:
    """The value of a hexadecimal literal: its digits as a whole number, times a power of two."""
    sign, whole, fraction, exponent = (F.regexp_extract(c, _HEX_GRAMMAR, k) for k in range(1, 5))
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    # 16 digits are more than a double holds; of the rest it only counts whether something is there.
    head, rest = F.substring(digits, 1, 16), F.substring(digits, 17, 1 << 20)
    number = F.conv(F.when(head == "", "0").otherwise(head), 16, 10).cast("decimal(20,0)")
    number = number + F.when(rest.rlike("[^0]") & (number % 2 == 0), 1).otherwise(0)
    power = exponent.cast("double") + 4 * (F.length(rest) - F.length(fraction))
    half = F.floor(F.greatest(F.least(power, F.lit(4000.0)), F.lit(-4000.0)) / 2).cast("double")
    bounded = F.greatest(F.least(power, F.lit(4000.0)), F.lit(-4000.0))
    # Two steps, as the power alone may be out of range where the product is not.
    value = number.cast("double") * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), bounded - half)
    return F.when(number == 0, 0.0).otherwise(value) * F.when(sign == "-", -1.0).otherwise(1.0)


def _double_value(c: Column) -> Column:
    # After the grammar guard, Spark's cast is Java's parser: it takes the
    # f/d suffix, NaN and signed Infinity as they are.
    decimal = F.trim(c, F.lit(_JAVA_TRIM_CHARS)).try_cast("double")
    # As a lambda, the long rule for rare literals stays out of the generated code.
    rare = F.transform(F.array(c), _hex_value)[0]
    return F.when(c.rlike(_DOUBLE_GRAMMAR), decimal).when(c.rlike(_HEX_GRAMMAR), rare)


def double_ok(c: Column) -> Column:
    """True when Java's ``Double.parseDouble`` would accept the text."""
    return F.coalesce(c.rlike(_DOUBLE_GRAMMAR) | c.rlike(_HEX_GRAMMAR), F.lit(False))


def double_or_zero(c: Column) -> Column:
    """Parse a double by Java's rules; 0.0 when it does not parse."""
    return F.coalesce(_double_value(c), F.lit(0.0)).cast("double")
