"""Strict JSON parsing in which an invalid value does not affect other values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of document 6c1f0b7e"
_QUOTED_BRACE_PATTERN = r'"(?:\{|\\u007[bB])'

_NUMBER_MARKER = "number 6c1f0b7e "
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_INTEGER_PATTERN = r"-?[0-9]{1,19}+(?![0-9.eE])"
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![ \t\r\n]*+:)"
)
# Each match is anchored to the end of the previous one, so it never starts inside a string.
_NEXT_UNSAFE_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN}|{_SHORT_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})'


def escape_numbers(text: Column) -> Column:
    """Encode all JSON numbers except short integers as marker-prefixed strings.

    Spark's parser would otherwise round them to doubles, or reject the whole document if a number
    is too long.
    """
    return F.regexp_replace(
        text, _NEXT_UNSAFE_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )


def unescape_numbers(text: Column) -> Column:
    """Restore the original number literals in a fragment of :func:`escape_numbers` output."""
    restored = F.regexp_replace(text, f'"{_NUMBER_MARKER}([^"]+)"', "$1")
    return F.when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def _parse_json_strict(text: Column, ddl: str) -> Column:
    """Parse ``text`` as ``ddl``; null unless it is exactly one JSON value of that type.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with a sentinel, which is the second and last element only if there is no such content.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',["{_END_SENTINEL}"]]'))

    def unwrap_value(values: Column) -> Column:
        has_sentinel = F.get(values, 1).cast("string").contains(_END_SENTINEL)
        return F.when((F.size(values) == 2) & has_sentinel, F.get(values, 0))

    # Bind the parsed value to a lambda argument so Spark doesn't re-parse it for each reference.
    parsed = F.from_json(wrapped, f"ARRAY<{ddl}>", _STRICT_JSON_OPTIONS)
    return F.get(F.transform(F.array(parsed), unwrap_value), 0)


def is_json(text: Column) -> Column:
    """Check whether the entire text is a single valid JSON value."""
    return _parse_json_strict(text, "STRING").isNotNull() | text.rlike(
        r"\A[ \t\r\n]*null[ \t\r\n]*\z"
    )


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into element strings; null unless the entire text is one valid array.

    Only objects start with '{' in the result. Spark returns strings unquoted, so in the rare case
    that a string starts with a brace, a second parse distinguishes it from an object.
    """
    elements = _parse_json_strict(text, "ARRAY<STRING>")
    masked_elements = _parse_json_strict(
        F.regexp_replace(text, _QUOTED_BRACE_PATTERN, '"-'), "ARRAY<STRING>"
    )
    objects = F.zip_with(
        elements, masked_elements, lambda e, masked: F.when(masked.startswith("{"), e)
    )
    return F.when(text.rlike(_QUOTED_BRACE_PATTERN), objects).otherwise(elements)


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of variants; null unless the entire text is one object."""
    return F.try_variant_get(
        _parse_json_strict(text, "VARIANT"), "$", "MAP<STRING, VARIANT>"
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(
            type_name.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(type_name)
        )
        .when(type_name == "VOID", "null")
        .when(type_name.isNotNull(), "number")
    )


def cast_variant_strict(value: Column, ddl: str) -> Column:
    """Cast a variant to STRING, BOOLEAN, INT or BIGINT; null on type mismatch or overflow.

    Only quoted integers are coerced. Escaped numbers are not accepted as strings.
    """
    actual_type = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "STRING")
    if ddl == "BOOLEAN":
        type_matches = actual_type == ddl
    elif ddl == "STRING":
        type_matches = (actual_type == ddl) & ~text.startswith(_NUMBER_MARKER)
    else:
        type_matches = (actual_type == "BIGINT") | (
            (actual_type == "STRING") & text.rlike(r"\A[+-]?[0-9]+\z")
        )
    return F.when(type_matches, F.try_variant_get(value, "$", ddl))
