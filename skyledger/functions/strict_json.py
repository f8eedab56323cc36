"""Strict JSON parsing. By default, `from_json` accepts single quotes, unquoted NaN and trailing content."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from skyledger.functions import ColumnOrName

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mistyped",
}

# The envelope's field names are randomised per process and never appear in output, so input cannot spoof them.
_SENTINEL = f"s{secrets.token_hex(8)}"
_VALUES = f"v{secrets.token_hex(8)}"


def parse_document(text: ColumnOrName, object_type: StructType | MapType) -> Column:
    """Parse a JSON string for use with `document_record` or `document_map`, and `has_mistyped_field`.

    The input is wrapped in an array, followed by a sentinel. The sentinel is the array's second element only if the
    input is exactly one JSON value: extra elements shift it, and closing the array early leaves it outside.
    """
    envelope = F.concat(
        F.lit(f'{{"{_VALUES}":['),
        text,
        F.lit(f',{{"{_SENTINEL}":""}}],"{_SENTINEL}":""}}'),
    )
    if isinstance(object_type, StructType):
        object_type = StructType([*object_type, StructField(_SENTINEL, StringType())])
    schema = (
        StructType()
        .add(_VALUES, ArrayType(object_type))
        .add(_SENTINEL, StringType())
        .add("mistyped", StringType())
    )
    return F.from_json(envelope, schema, _PARSER_OPTIONS)


def document_record(document: str) -> Column:
    """Extract the struct from a parsed column; null unless the input was exactly one complete JSON object."""
    return F.when(
        _is_one_value(document), F.get(f"{document}.{_VALUES}", 0).dropFields(_SENTINEL)
    )


def document_map(document: str) -> Column:
    """Like `document_record`, for a column that was parsed into a map."""
    return F.when(_is_one_value(document), F.get(f"{document}.{_VALUES}", 0))


def _is_one_value(document: str) -> Column:
    values = f"{document}.{_VALUES}"
    sentinel_check = f"{document}.{_SENTINEL} IS NOT NULL AND size({values}) = 2 AND get({values}, 1)['{_SENTINEL}'] IS NOT NULL"
    # The parser recovers from some syntax errors inside a value as if they were type mismatches, but not when it skips
    # the value. Reparse those documents from the raw text in `mistyped`, with a schema that skips the values.
    reparsed_sentinel = F.from_json(
        f"{document}.mistyped", f"{_SENTINEL} STRING", _PARSER_OPTIONS
    )[_SENTINEL]
    return F.expr(sentinel_check) & (
        ~has_mistyped_field(document) | reparsed_sentinel.isNotNull()
    )


def quote_numbers(text: ColumnOrName) -> Column:
    """Quote each number in a JSON string to preserve its digits. The parser would otherwise round it to a double."""
    return F.regexp_replace(
        text, r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)', '"$1$2"'
    )


def has_mistyped_field(document: str) -> Column:
    """Return whether any value in a parsed column did not match its declared type."""
    return F.isnotnull(f"{document}.mistyped")


def parse_marked_fields(text: ColumnOrName) -> Column:
    """Parse a JSON string into a document holding a map of all its fields, for use with `field_name` and `json_type`.

    A marker space is first inserted after every quote. It is ignored between tokens, but prefixes every key and string
    value, which distinguishes the string "3" from the number 3 once both are parsed as strings.
    """
    return parse_document(
        F.replace(text, F.lit('"'), F.lit('" ')), MapType(StringType(), StringType())
    )


def field_name(marked_name: Column) -> Column:
    """Restore the original field name from a `parse_marked_fields` key."""
    return F.replace(F.substr(marked_name, F.lit(2)), F.lit('" '), F.lit('"'))


def json_type(marked_value: Column) -> Column:
    """Return the JSON type of a `parse_marked_fields` value. A number with a fraction or an exponent is 'decimal'."""
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.contains(".") | marked_value.contains("Infinity"), "decimal")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("integer")
    )
