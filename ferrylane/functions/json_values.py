"""Strict JSON handling: parse once into variants, extract typed values, and serialize to text."""

import secrets
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    lower,
    map_entries,
    map_filter,
    nullif,
    raise_error,
    regexp_replace,
    schema_of_variant,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

from ferrylane.functions import ColumnOrName, as_column
from ferrylane.functions.json_limits import rewrite_for_parser_limits
from ferrylane.functions.text import matches

# Lowercase strings interpreted as true.
TRUE_STRINGS = ("yes", "y", "true", "1")

# Marks the wrappers added during parsing. Random, so it won't collide with document content.
_MARKER = f"m{secrets.token_hex(12)}"
_UP_TO_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
_ZERO = r"-?0(\.0+)?([eE].+)?"


def with_parsed_json(df: DataFrame, text: ColumnOrName, output_col: str) -> DataFrame:
    """Add a parsed variant column, which is null unless the text is exactly one JSON value.

    This works around three limitations of Spark's parser. It ignores content after the first value,
    so the text is parsed inside an array that must end with a marker. It does not preserve numeric
    literals, so they are wrapped as strings; use this module's functions to read the result. It
    also rejects some valid documents, so `rewrite_for_parser_limits` rechecks only the rejected
    ones. A valid document that is too large for a variant raises an error rather than being
    treated as invalid.
    """

    def parse(wrapped_json: Column) -> Column:
        parsed_array = try_parse_json(
            concat(lit("["), wrapped_json, lit(f',"{_MARKER}"]'))
        )
        return transform(array(parsed_array), extract_single_value)[0]

    def extract_single_value(parsed_array: Column) -> Column:
        is_single_value = try_variant_get(parsed_array, "$[1]", "string") == _MARKER
        return when(is_single_value, value_at(parsed_array, "$[0]"))

    wrapped_json = regexp_replace(
        text, _UP_TO_NEXT_NUMBER + _NUMBER, f'$1{{"{_MARKER}":"$2"}}'
    )
    df = df.withColumn(output_col, parse(wrapped_json))
    df = df.withColumn(
        _MARKER,
        rewrite_for_parser_limits(when(isnull(output_col), as_column(text)), _MARKER),
    )
    size_error = raise_error(
        lit("a JSON document is valid, but too large for a variant")
    )
    fallback = when(isnotnull(_MARKER), coalesce(parse(col(_MARKER)), size_error))
    return df.withColumn(output_col, coalesce(output_col, fallback)).drop(_MARKER)


def value_at(document: ColumnOrName, path: str) -> Column:
    """Get the value at a path like ``$.user.name``; SQL null if missing, but not for JSON null."""
    return try_variant_get(document, path, "variant")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: ColumnOrName) -> Column:
    """Return the original text of a JSON number, or null for any other type."""
    return try_variant_get(value, f"$.{_MARKER}", "string")


def as_boolean(value: Column) -> Column:
    """Return true for ``true``, a nonzero number, or one of `TRUE_STRINGS`; otherwise false."""
    is_true_string = lower(value.cast("string")).isin(*TRUE_STRINGS)
    return coalesce(~matches(as_number(value), _ZERO), is_true_string, lit(False))


def contains_all_strings(value: Column, required: Collection[str]) -> Column:
    """Check whether the value is an array containing all the required strings."""
    strings = transform(value.try_cast("array<variant>"), as_string)
    return array_size(array_except(lit(list(required)), strings)).eqNullSafe(0)


def members_except(document: ColumnOrName, keys: Collection[str]) -> Column:
    """Return an object's members as a map, excluding the given keys; null for non-objects."""
    members = try_variant_get(document, "$", "map<string,variant>")
    filtered_members = map_filter(members, lambda key, _: ~key.isin(*keys))
    return when(as_number(document).isNull(), filtered_members)


def member_keys(members: ColumnOrName) -> Column:
    """Return the sorted keys of a map produced by `members_except`."""

    def decode_key(entry: Column) -> Column:
        hex_key = substr(
            try_variant_get(entry["value"], "$[2]", "string"), lit(len(_MARKER) + 2)
        )
        is_long_key = entry["key"].startswith(f"{_MARKER}k")
        return when(is_long_key, unhex(hex_key).cast("string")).otherwise(entry["key"])

    return sort_array(transform(map_entries(members), decode_key))


def to_json_text(value: ColumnOrName) -> Column:
    """Serialize a document or its members to JSON, preserving the original numeric literals."""

    def decode_segment(segment: Column, index: Column) -> Column:
        return when(index % 2 == 1, unhex(segment).cast("string")).otherwise(segment)

    text = regexp_replace(to_json(value), rf',"{_MARKER}e\w*+"\]', "")
    segments = split(text, rf'(?:"{_MARKER}k\w++":)?\["{_MARKER}x|{_MARKER}x"[,\]]')
    text = array_join(transform(segments, decode_segment), "")
    return regexp_replace(text, rf'\{{"{_MARKER}":"([^"]*)"\}}', "$1")


def to_json_object(columns: Sequence[str]) -> Column:
    """Serialize the non-null columns to a JSON object; null if the object would be empty."""
    return nullif(to_json(struct(*columns), {"ignoreNullFields": "true"}), lit("{}"))
