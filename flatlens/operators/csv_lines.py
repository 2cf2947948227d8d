"""Validation, schema inference and parsing for raw CSV lines.

Input DataFrames have ``line_id``, ``dataset``, ``file_name``, ``line_no`` (1 is the header) and ``line_text``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    min_by,
    size,
    transform,
    when,
)

from flatlens.frames import (
    deduplicate_column_names,
    create_small_dataframe,
    sql_string_literal,
)
from flatlens.functions.csv_fields import (
    MISSING_TOKENS,
    matches_type,
    missing_to_null,
    malformed_record_reason,
    split_fields,
)
from flatlens.markets import MARKETS
from flatlens.operators.joins import Lookup
from flatlens.sources.schemas import SOURCE_COLUMNS

# Candidate SQL types, narrowest first, keyed by the name used in the schema inference counts.
_VALUE_KINDS = {"integer": "bigint", "decimal": "double", "boolean": "boolean"}
_TYPES = (*_VALUE_KINDS.values(), "string")

CELL_COLUMNS = (
    "line_id long, position long, column string, inferred_type string, "
    + ", ".join(f"{data_type}_value {data_type}" for data_type in _TYPES)
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate lines against their declared schema, adding ``fields`` and, if malformed, a rejection ``reason``.

    Headers and empty lines are dropped. Only malformed lines keep their text, to avoid storing every value twice.
    """
    type_mismatches = F.filter(
        "declared",
        lambda column, index: ~_matches_type(get("fields", index), column["type"]),
    )
    reason = coalesce(
        when(col("declared").isNull(), "unknown_dataset"),
        malformed_record_reason(col("fields"), size("declared")),
        concat(lit("bad_value:"), get(type_mismatches, 0)["name"]),
    )
    return _with_rejection_reason(
        lines.withColumn("declared", _declared_columns()), reason
    ).drop("declared")


def validate_field_counts(
    lines: DataFrame, field_counts: Mapping[str, int]
) -> DataFrame:
    """Validate lines like ``validate_lines``, for datasets where only the field count is known."""
    lookup = Lookup(
        create_small_dataframe(
            lines.sparkSession, field_counts.items(), "dataset string, width int"
        ),
        ["dataset"],
    )
    reason = coalesce(
        when(col("width").isNull(), "no_header"),
        malformed_record_reason(col("fields"), col("width")),
    )
    return _with_rejection_reason(lookup.attach(lines), reason).drop("width")


def _with_rejection_reason(lines: DataFrame, reason: Column) -> DataFrame:
    records = lines.filter("line_no <> 1 AND line_text <> ''")
    fields_df = records.withColumn(
        "fields", transform(split_fields(col("line_text")), missing_to_null)
    )
    validated_df = fields_df.withColumn("reason", reason)
    return validated_df.withColumn(
        "line_text", when(col("reason").isNotNull(), col("line_text"))
    )


def _declared_columns() -> Column:
    cases = []
    for market in MARKETS:
        columns = (
            f"struct('{name}' AS name, '{data_type}' AS type)"
            for name, data_type in SOURCE_COLUMNS[market.table].items()
        )
        cases.append(f"WHEN '{market.table}' THEN array({', '.join(columns)})")
    return expr(f"CASE dataset {' '.join(cases)} END")


def _matches_type(field: Column, declared_type: Column) -> Column:
    is_match = when(field.isNull() | (declared_type == "string"), True)
    for data_type in _VALUE_KINDS.values():
        is_match = is_match.when(
            declared_type == data_type, matches_type(field, data_type)
        )
    return is_match


def parse_with_declared_schema(validated_df: DataFrame, dataset: str) -> DataFrame:
    """Cast a dataset's valid lines from ``validate_lines`` to its declared schema, keeping ``line_id``."""
    columns = enumerate(SOURCE_COLUMNS[dataset].items())
    casts = [
        f"try_cast(get(fields, {index}) AS {data_type}) AS {name}"
        for index, (name, data_type) in columns
    ]
    return validated_df.filter(
        col("reason").isNull() & (col("dataset") == dataset)
    ).selectExpr(*casts, "line_id")


def malformed_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original text, source and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").drop("fields")


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column, and count the values of each kind.

    Values are pre-aggregated per field count before the join with the header, so only the counts are joined.
    """
    value = col("value")
    kind = when(value.isin(*MISSING_TOKENS), "missing")
    for name, data_type in _VALUE_KINDS.items():
        kind = kind.when(matches_type(value, data_type), name)
    join_keys = ["dataset", "width", "position"]
    kinds = ["missing", *_VALUE_KINDS, "text"]
    kind_counts = (
        _values(lines.filter("line_no <> 1"))
        .groupBy(*join_keys, kind.otherwise("text").alias("kind"))
        .count()
    )

    headers = lines.filter("line_no = 1 AND line_text <> ''").groupBy("dataset")
    header_fields = _values(
        headers.agg(min_by("line_text", "line_id").alias("line_text"))
    )
    counts = (
        header_fields.join(kind_counts, join_keys, "left")
        .groupBy("dataset", "position", value.alias("column"))
        .agg(
            *(
                expr(
                    f"coalesce(sum(count) FILTER (WHERE kind = '{name}'), 0) AS {name}_count"
                )
                for name in kinds
            )
        )
    )
    type_expr = """
        CASE WHEN text_count > 0 OR (boolean_count > 0 AND integer_count + decimal_count > 0) THEN 'string'
             WHEN boolean_count > 0 THEN 'boolean'
             WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint'
             ELSE 'double' END AS inferred_type
    """
    return counts.selectExpr(
        "dataset", "position", "column", type_expr, *(f"{name}_count" for name in kinds)
    )


def parse_with_inferred_schema(
    validated_df: DataFrame, dataset: str, columns: Sequence[Row]
) -> DataFrame:
    """Cast a dataset's valid lines from ``validate_field_counts`` to its inferred schema, keeping ``line_id``.

    ``columns`` holds the dataset's rows from ``infer_schema``.
    """
    casts = [
        f"CAST(fields[{column.position - 1}] AS {column.inferred_type})"
        for column in columns
    ]
    parsed_df = validated_df.filter(
        col("reason").isNull() & (col("dataset") == dataset)
    ).selectExpr(*casts, "line_id")
    return parsed_df.toDF(
        *deduplicate_column_names(
            (column.column for column in columns), taken=["line_id"]
        ),
        "line_id",
    )


def unpivot_to_cells(parsed_df: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """Unpivot the output of ``parse_with_inferred_schema`` to one row per value.

    The result uses the ``CELL_COLUMNS`` schema, so datasets with different schemas can be unioned.
    """
    stack_args = []
    for index, column in enumerate(columns):
        stack_args += [
            f"{column.position}L",
            sql_string_literal(column.column),
            sql_string_literal(column.inferred_type),
        ]
        stack_args += [
            (
                f"value_{index}"
                if data_type == column.inferred_type
                else f"{data_type}(null)"
            )
            for data_type in _TYPES
        ]
    renamed_df = parsed_df.toDF(
        *(f"value_{index}" for index in range(len(columns))), "line_id"
    )
    unpivoted_df = renamed_df.selectExpr(
        "line_id", f"stack({len(columns)}, {', '.join(stack_args)})"
    )
    return unpivoted_df.toDF(*(column.split()[0] for column in CELL_COLUMNS.split(",")))


def _values(lines: DataFrame) -> DataFrame:
    fields_df = lines.select("dataset", split_fields(col("line_text")).alias("fields"))
    exploded_df = fields_df.withColumn("width", size("fields")).selectExpr(
        "dataset", "width", "posexplode_outer(fields)"
    )
    return exploded_df.selectExpr(
        "dataset", "width", "pos + 1L AS position", "col AS value"
    ).filter("value IS NOT NULL")
