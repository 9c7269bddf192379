"""Strict conversion between JSON strings and typed columns.

`from_json` alone is lenient: it coerces numbers to strings or timestamps, and ignores trailing content
after the object. Here, a field that does not match its declared type becomes null without affecting the
other fields, and input that is not a JSON object parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d(\.\d{1,6})?"

# Matches strings that `from_json` may have coerced from a number, array, object or boolean.
_MAYBE_NON_STRING_PATTERN = r"\A([-\d\[{]|true\z|false\z)"

# Maps variant types to JSON type names. All unlisted types are numeric.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}

_END_SENTINEL = "_end_of_document"
_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def parse_json_object(json_col: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct. Each field still needs `strict_cast` to get its declared type."""
    return _parse_single_object(
        json_col, _get_read_type(schema).add(_END_SENTINEL, BooleanType())
    )


def json_field_types(json_col: Column) -> Column:
    """Map each field of a JSON object to its JSON type name, including undeclared fields."""
    fields = _parse_single_object(json_col, MapType(StringType(), VariantType()))
    return F.transform_values(fields, lambda _, variant: _json_type(variant))


def strict_cast(
    value: Column, declared_type: DataType, json_col: Column, path: str
) -> Column:
    """Cast the field at `path` from `parse_json_object` to its declared type, or to null on a type mismatch."""
    match declared_type:
        case StringType():
            # Reparse the document only for ambiguous values, to check whether the original was a JSON string.
            variant = F.try_variant_get(F.try_parse_json(json_col), path, "variant")
            return F.when(
                value.rlike(_MAYBE_NON_STRING_PATTERN),
                F.when(_is_json_string(variant), value),
            ).otherwise(value)
        case DateType():
            return F.when(
                value.rlike(rf"\A{_DATE_PATTERN}\z"), value.try_cast(declared_type)
            )
        case TimestampType():
            return F.when(
                value.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), value.try_cast(declared_type)
            )
        case ArrayType(elementType=StringType()):
            return F.transform(
                value,
                lambda variant: F.when(
                    _is_json_string(variant), variant.cast("string")
                ),
            )
        case StructType():
            fields = [
                strict_cast(
                    value[field.name], field.dataType, json_col, f"{path}.{field.name}"
                ).alias(field.name)
                for field in declared_type
            ]
            return F.struct(*fields)
    return value


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns to compact JSON, preserving column order, null fields and microsecond precision."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS)


def _parse_single_object(json_col: Column, schema: StructType | MapType) -> Column:
    """Parse JSON with `schema` in a single pass, returning null unless the input is exactly one object.

    The parser stops after the first value. To detect trailing content, the input is wrapped in an array
    with a sentinel, which must be parsed as the next element.
    """
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(f',{{"{_END_SENTINEL}":true}}]')
    )

    def unwrap_if_valid(values: Column) -> Column:
        first = (
            values[0].dropFields(_END_SENTINEL)
            if isinstance(schema, StructType)
            else values[0]
        )
        return F.when(
            (F.size(values) == 2) & F.get(values, 1)[_END_SENTINEL].isNotNull(), first
        )

    return F.transform(
        F.array(F.from_json(wrapped_json, ArrayType(schema), _READ_OPTIONS)),
        unwrap_if_valid,
    )[0]


def _json_type(variant: Column) -> Column:
    type_names = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.coalesce(
        type_names[F.substring_index(F.schema_of_variant(variant), "<", 1)],
        F.lit("number"),
    )


def _is_json_string(variant: Column) -> Column:
    return F.schema_of_variant(variant) == "STRING"


def _get_read_type(declared_type: DataType) -> DataType:
    """Return the type to parse a field as, so that `strict_cast` can still validate the original value."""
    match declared_type:
        case DateType() | TimestampType():
            return StringType()
        case ArrayType(elementType=StringType()):
            return ArrayType(VariantType())
        case StructType():
            return StructType(
                [
                    StructField(field.name, _get_read_type(field.dataType))
                    for field in declared_type
                ]
            )
    return declared_type
