"""Parse JSON documents into flat, typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.payloads import strict_cast, parse_json_object


def unpack_json(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Replace a JSON column with the fields declared in `schema`, preserving every row.

    Malformed JSON yields null fields, and a missing nested object yields a struct of nulls.
    """
    struct_type = StructType.fromDDL(schema)
    raw_json = F.col(column)
    # A predicate pushed below a plain projection re-parses the JSON for each field it references.
    # A generator blocks predicate pushdown, so each document is parsed once.
    parsed_df = df.select(
        "*", F.inline(F.array(parse_json_object(raw_json, struct_type)))
    )
    typed_cols = {
        field.name: strict_cast(
            F.col(field.name), field.dataType, raw_json, f"$.{field.name}"
        )
        for field in struct_type
    }
    return parsed_df.withColumns(typed_cols).drop(column)


def flatten(df: DataFrame, *struct_cols: str) -> DataFrame:
    """Replace each named struct with one `<struct>_<field>` column per field, preserving column order."""
    columns = []
    for field in df.schema:
        if field.name in struct_cols:
            columns += [
                F.col(field.name)[subfield].alias(f"{field.name}_{subfield}")
                for subfield in field.dataType.names
            ]
        else:
            columns.append(F.col(field.name))
    return df.select(*columns)


def explode_array(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Explode an array column into one row per element. A null or empty array yields one row with a null."""
    return df.withColumn(output_col, F.explode_outer(column)).drop(column)
