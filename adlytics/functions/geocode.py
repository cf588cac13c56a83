"""Expressions over reverse-geocoding replies.

A reply body is parsed once into a Variant (``try_parse_json``), which keeps
mixed arrays intact: elements that are JSON objects are told apart from arrays,
strings and numbers, and malformed bodies parse to NULL instead of failing.
Only these paths are read: ``status``,
``regeocode.addressComponent.businessAreas[].name``,
``regeocode.pois[].businessarea`` and ``regeocode.pois[].type``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from adlytics.functions.text import split_keep_inner


def parse_body(body: Column) -> Column:
    """The body as a Variant; NULL when it is not one valid JSON value.

    The parser ignores what follows a value, so the body is parsed as the only
    element of an array, where nothing may follow. A stray ``]`` would end that
    array early, but not an object, so the body must be right inside one too.
    """
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.when((F.size(values) == 1) & inside.isNotNull(), values[0])


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def status_ok(v: Column) -> Column:
    """``status`` is a number or numeric string other than 0 (all else counts as 0)."""
    kind = F.schema_of_variant(_get(v, "$.status", "variant"))
    number = F.coalesce(_get(v, "$.status", "double"), F.lit(0.0))
    return (number != F.lit(0.0)) & (F.coalesce(kind, F.lit("")) != F.lit("BOOLEAN"))


def _object_size(v: Column, path: str) -> Column:
    return F.coalesce(F.size(_get(v, path, "map<string,variant>")), F.lit(-1))


def regeocode_nonempty(v: Column) -> Column:
    """``regeocode`` is a JSON object with at least one key."""
    return _object_size(v, "$.regeocode") > 0


def _array(v: Column, path: str) -> Column:
    return _get(v, path, "array<variant>")


def _objects(arr: Column) -> Column:
    """Elements of a Variant array that are JSON objects, in order."""
    return F.filter(arr, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull())


def _text_or_null_word(e: Column, field: str) -> Column:
    """A field as text; a missing or JSON-null field is written ``null``."""
    return F.coalesce(F.try_variant_get(e, f"$.{field}", "string"), F.lit("null"))


def pois(v: Column) -> Column:
    return _array(v, "$.regeocode.pois")


def reply_ok(v: Column) -> Column:
    """Valid JSON, non-zero status, non-empty ``regeocode`` and non-empty ``pois``."""
    return F.coalesce(
        v.isNotNull() & status_ok(v) & regeocode_nonempty(v) & (F.coalesce(F.size(pois(v)), F.lit(0)) > 0),
        F.lit(False),
    )


def poi_objects(v: Column) -> Column:
    return _objects(pois(v))


def business_areas(v: Column) -> Column:
    """Comma-joined ``name`` of each object in ``businessAreas``; '' on any failure.

    '' when the status is 0, or ``regeocode``, ``addressComponent`` or
    ``businessAreas`` is missing or empty. Non-object elements are skipped and
    a missing name is written ``null``.
    """
    areas = _array(v, "$.regeocode.addressComponent.businessAreas")
    usable = (
        status_ok(v)
        & regeocode_nonempty(v)
        & (_object_size(v, "$.regeocode.addressComponent") > 0)
        & (F.coalesce(F.size(areas), F.lit(0)) > 0)
    )
    names = F.transform(_objects(areas), lambda e: _text_or_null_word(e, "name"))
    return F.when(usable, F.array_join(names, ",")).otherwise(F.lit(""))


def first_poi_area(v: Column) -> Column:
    """``businessarea`` of the first object among the POIs (NULL if missing)."""
    return F.try_variant_get(F.get(poi_objects(v), 0), "$.businessarea", "string")


def poi_type_pieces(v: Column) -> Column:
    """The POI types joined with ';' and split again, trailing empty pieces removed."""
    joined = F.array_join(F.transform(poi_objects(v), lambda e: _text_or_null_word(e, "type")), ";")
    return split_keep_inner(joined, ";")
