"""Schema-agnostic DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatlens.functions.numbers import round_half_even


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Make column names unique by appending the 1-based position to any empty or taken name (case-insensitive)."""
    seen = {"", *map(str.lower, taken)}
    unique_names = []
    for position, name in enumerate(names, 1):
        while name.lower() in seen:
            name = f"{name}_{position}"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def sql_string_literal(text: str) -> str:
    """Quote text as a SQL string literal. Dollar signs are escaped too, so Spark does not expand ``${name}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns that have one of the given SQL types."""
    return [name for name, data_type in df.dtypes if data_type in types]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Spark sorts NaN above all numbers and propagates it into averages."""
    return df.withColumns(
        {
            name: expr(f"nanvl({quote_identifier(name)}, null)")
            for name in columns_of_type(df, "double")
        }
    )


def round_doubles(
    df: DataFrame, digits: int = 2, exclude: Sequence[str] = ()
) -> DataFrame:
    """Round double columns for display. Apply this last: binning, sorting and aggregation need unrounded values."""
    names = [name for name in columns_of_type(df, "double") if name not in exclude]
    return df.withColumns(
        {name: round_half_even(col(quote_identifier(name)), digits) for name in names}
    )


def cast_booleans_to_int(df: DataFrame) -> DataFrame:
    """Cast all boolean columns to 0 or 1."""
    return df.withColumns(
        {
            name: col(quote_identifier(name)).cast("long")
            for name in columns_of_type(df, "boolean")
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, recording each one's name in a leading ``source_col`` column."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Arrow transfers them to the JVM, so no Python worker starts."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
