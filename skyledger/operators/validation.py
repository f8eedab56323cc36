"""Type validation applied to every record before it is published.

Each `validate_*` function adds two columns: `record`, a struct of the 21 wire fields with coerced values, and `errors`,
a comma-separated list of the invalid fields, or '' for an accepted record. Ranges and time formats are not checked.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from skyledger.functions import prevent_inlining
from skyledger.functions.numbers import finite_or_null, parse_double, parse_integer
from skyledger.functions.strict_json import (
    document_record,
    has_mistyped_field,
    parse_document,
    quote_numbers,
)
from skyledger.schema import RECORD_FIELDS, WIRE_NAMES, Field
from skyledger.sources.csv_files import DIALECT

CSV_HEADER = ",".join(WIRE_NAMES)

# The CSV parser would accept a line truncated inside quotes, and fail on one with thousands of fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_RECORD_PATTERN = (
    rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(WIRE_NAMES) - 1}}}\z"
)


def is_accepted() -> Column:
    return F.col("errors") == ""


def get_accepted_records(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the wire records that passed validation, along with `extra_columns`."""
    return validated.filter(is_accepted()).select(*extra_columns, "record.*")


def null_column_names(columns: Mapping[str, str]) -> Column:
    """Return a comma-separated list of the names whose column is null."""
    name_exprs = ", ".join(
        f"IF({column} IS NULL, '{name}', NULL)" for name, column in columns.items()
    )
    return F.expr(f"concat_ws(',', {name_exprs})")


def validate_posts(posts: DataFrame) -> DataFrame:
    """Validate the JSON in `body`. If it is not a single strict JSON object, the error is 'body'.

    Text fields must be strings. Numeric fields may be numbers or numeric strings.
    """
    typed_schema = StructType(
        [
            StructField(
                field.wire_name, field.data_type if field.is_number else VariantType()
            )
            for field in RECORD_FIELDS
        ]
    )
    string_schema = ", ".join(
        f"{field.wire_name} STRING" for field in RECORD_FIELDS if field.is_number
    )
    # Most bodies match the declared types. Only the rest are parsed again, as strings for coercion.
    parsed = posts.withColumn(
        "_document", parse_document("body", typed_schema)
    ).withColumns(
        {
            "_typed": document_record("_document"),
            "_text": F.when(
                has_mistyped_field("_document"),
                F.from_json(quote_numbers("body"), string_schema),
            ),
        }
    )
    matches_schema = F.isnull("_text")

    def parse_field(field: Field) -> Column:
        field_path = f"_typed.{field.wire_name}"
        if field.is_number:
            return F.when(matches_schema, finite_or_null(field_path)).otherwise(
                _parse_number(field)
            )
        return F.expr(
            f"IF(schema_of_variant({field_path}) = 'STRING', string({field_path}), NULL)"
        )

    return _validate_rows(parsed, parse_field, F.when(F.isnull("_typed"), "body")).drop(
        "_document", "_typed", "_text"
    )


def validate_csv_lines(lines: DataFrame) -> DataFrame:
    """Validate the CSV in `line_text`, skipping empty lines and headers.

    A line that is not exactly 21 properly quoted fields has the error 'fields'. Only the city may be empty, and
    values are not trimmed.
    """
    string_schema = ", ".join(f"{name} STRING" for name in WIRE_NAMES)
    line = F.col("line_text")
    parsed = lines.filter(~line.isin("", CSV_HEADER)).withColumn(
        "_text",
        F.when(
            line.rlike(_CSV_RECORD_PATTERN), F.from_csv(line, string_schema, DIALECT)
        ),
    )

    def parse_field(field: Field) -> Column:
        if field.is_number:
            return _parse_number(field)
        return F.expr(
            "nvl(_text.city, '')"
            if field.name == "city"
            else f"_text.{field.wire_name}"
        )

    return _validate_rows(
        parsed, parse_field, F.when(F.isnull("_text"), "fields")
    ).drop("_text")


def validate_typed_records(wire_records: DataFrame) -> DataFrame:
    """Validate wire records that are already typed, so only nulls and non-finite numbers can fail."""
    finite_columns = {
        name: finite_or_null(name)
        for name, dtype in wire_records.dtypes
        if dtype == "double"
    }
    checked = wire_records.withColumns(
        {"record": F.struct(*WIRE_NAMES), **finite_columns}
    )
    return checked.select(
        "record", null_column_names(dict(zip(WIRE_NAMES, WIRE_NAMES))).alias("errors")
    )


def _parse_number(field: Field) -> Column:
    field_path = f"_text.{field.wire_name}"
    return (
        parse_integer(field_path, field.data_type)
        if field.is_integer
        else parse_double(field_path)
    )


def _validate_rows(
    df: DataFrame, parse_field: Callable[[Field], Column], parse_error: Column
) -> DataFrame:
    record = F.named_struct(
        *[
            arg
            for field in RECORD_FIELDS
            for arg in (F.lit(field.wire_name), parse_field(field))
        ]
    )
    validated = df.withColumns(
        {"record": prevent_inlining(record), "errors": parse_error}
    )
    field_errors = null_column_names({name: f"record.{name}" for name in WIRE_NAMES})
    return validated.withColumn("errors", F.coalesce("errors", field_errors))
