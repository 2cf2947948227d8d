"""Read and write RFC 4180 CSV (UTF-8, with a header row), compatible with spreadsheets and BI tools."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnan,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from flatlens.errors import BadInputError
from flatlens.frames import columns_of_type, deduplicate_column_names, quote_identifier
from flatlens.functions.csv_fields import (
    missing_to_null,
    malformed_record_reason,
    split_fields,
)
from flatlens.sources import files
from flatlens.sources.csv_records import is_blank, read_records
from flatlens.sources.scratch import staged

log = logging.getLogger(__name__)

# By default, Spark escapes quotes with a backslash and trims whitespace, both of which corrupt text values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_ROWS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    quarantine: Callable[[DataFrame], object] | None = None,
    skip: Collection[str] = (),
) -> DataFrame:
    """Read a raw CSV file, or a directory of files with the same header, as string columns.

    Files in ``skip`` and blank lines are ignored, and common missing-value markers become null. Malformed records (bad
    quoting or a field count that differs from the header) are never dropped silently: they are passed to
    ``quarantine`` with their file, line and reason, and their count is logged as a warning. Without ``quarantine``,
    they raise ``BadInputError``.
    """
    records = read_records(spark, {path: path}, skip).withColumn(
        "fields", split_fields(col("line_text"))
    )
    headers = (
        records.filter("is_header")
        .groupBy("fields")
        .agg(F.min("file_name").alias("file_name"))
        .take(2)
    )
    if len(headers) != 1 or headers[0].fields is None:
        offending_files = " and ".join(header.file_name for header in headers) or path
        raise BadInputError(
            f"A CSV source needs the same well-formed header in each file; see {offending_files}."
        )
    column_names = deduplicate_column_names(headers[0].fields)

    reason = malformed_record_reason(col("fields"), lit(len(column_names)))
    parse_error = when(
        reason.isNotNull(),
        struct("file_name", "line_no", "line_text", reason.alias("reason")),
    )
    validated = records.filter(~col("is_header") & ~is_blank()).select(
        parse_error.alias("fault"), transform("fields", missing_to_null).alias("cells")
    )
    parsed = staged(
        validated.selectExpr(
            "fault", *(f"get(cells, {i}) AS cell_{i}" for i in range(len(column_names)))
        )
    )
    _handle_malformed_records(
        parsed.filter("fault IS NOT NULL").select("fault.*"), quarantine
    )
    return parsed.filter("fault IS NULL").drop("fault").toDF(*column_names)


def _handle_malformed_records(
    malformed: DataFrame, quarantine: Callable[[DataFrame], object] | None
) -> None:
    count, first = malformed.agg(
        F.count("*"), F.min(struct("file_name", "line_no", "reason"))
    ).first()
    if quarantine:
        quarantine(malformed)
    if count:
        summary = f"{count} malformed record(s), the first in line {first.line_no} of {first.file_name} ({first.reason})"
        if not quarantine:
            raise BadInputError(
                f"Found {summary}. Mend them, or run a job, which quarantines them."
            )
        log.warning("Quarantined %s.", summary)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. File sizes are bounded, so each file is read by a single task."""
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(
        path, schema=schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, overwriting the previous export. Null and NaN become empty fields."""
    writer = _format_csv_fields(df).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    )
    writer.csv(
        files.claim_output_path(df.sparkSession, path), mode="overwrite", lineSep="\n"
    )


def _format_csv_fields(df: DataFrame) -> DataFrame:
    """Format all double columns as strings using a single lambda.

    One expression per column would make the generated code for a wide table too large to compile.
    """
    double_columns = columns_of_type(df, "double")
    formatted_values = transform(
        array(*map(quote_identifier, double_columns)).cast("array<double>"),
        _format_plain_decimal,
    )
    formatted_columns = {
        name: expr(f"_digits[{i}]") for i, name in enumerate(double_columns)
    }
    return (
        df.withColumn("_digits", formatted_values)
        .withColumns(formatted_columns)
        .drop("_digits")
    )


def _format_plain_decimal(value: Column) -> Column:
    """Format a double as a string, avoiding the JVM's scientific notation for prices of ten million or more."""
    plain_decimal = regexp_replace(
        value.cast("decimal(30, 12)").cast("string"), "(?<=[0-9])0+$", ""
    )
    return when(F.abs(value).between(1e7, 1e15), plain_decimal).when(
        ~isnan(value), value.cast("string")
    )
