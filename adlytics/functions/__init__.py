"""Column expressions shared by the jobs: text, numbers, geohash and JSON."""

from adlytics.functions.geohash import in_box, with_geohash
from adlytics.functions.numbers import double_ok, double_or_zero, int_ok, int_or_zero
from adlytics.functions.text import is_blank, not_blank, split_all, split_keep_inner, utf16_length

__all__ = [
    "double_ok",
    "double_or_zero",
    "in_box",
    "int_ok",
    "int_or_zero",
    "is_blank",
    "not_blank",
    "split_all",
    "split_keep_inner",
    "utf16_length",
    "with_geohash",
]
