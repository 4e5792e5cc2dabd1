"""Reading the raw Parquet inputs with declared schemas.

Each table lives in ``<tables_dir>/<name>.parquet``. The declared schema is checked
against the file's own schema before any data is read; a missing column or a column of
another type fails the job instead of being coerced, so a bad delivery cannot silently
turn a number column into text or drop precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopfloor import schemas


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select the declared columns in declared order, failing on a missing or retyped one."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one input table, checked against its declared schema."""
    schema = schema or schemas.INPUTS[name]
    path = table_path(tables_dir, name)
    return conform(spark.read.parquet(path), schema, path)


def weekly_dept_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weekly_dept_sales")


def store_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_profiles")


def store_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_conditions")


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")
