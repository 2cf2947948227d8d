"""Split CSV files of any size into records, each tagged with its file name and line number.

Files are read in parallel as plain text lines. Only a line with an odd quote count can start or end a multiline
record, so only those lines are paired. A pair that does not form a valid record is left as separate lines, so an
unmatched quote invalidates only its own line.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    min_by,
    monotonically_increasing_id,
    row_number,
)

from flatlens.frames import union_with_source
from flatlens.functions.csv_fields import (
    closes_quoted_field,
    opens_quoted_field,
    split_fields,
)
from flatlens.operators.joins import Lookup
from flatlens.sources import files
from flatlens.sources.scratch import staged

# Quotes further apart than this are treated as unmatched, so a single task never collects the rest of a file.
_MAX_RECORD_LINES = 1_000_000

_FILE_KEYS = ["dataset", "file_name"]
_COLUMNS = ["line_id", *_FILE_KEYS, "line_no", "line_text", "is_header"]


def is_blank() -> Column:
    """Return a predicate that is true when ``line_text`` is empty or contains only whitespace."""
    return col("line_text").rlike(r"\A\s*+\z")


def read_records(
    spark: SparkSession, paths: Mapping[str, str], skip: Collection[str] = ()
) -> DataFrame:
    """Read one row per CSV record from each dataset's path, excluding the files in ``skip``.

    The columns are a unique ``line_id``, ``dataset``, ``file_name``, ``line_no`` (the record's first line),
    ``line_text`` and ``is_header``, which marks each file's first non-blank record. LF, CRLF and mixed line endings
    are supported.
    """
    line_exprs = (
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )
    scans = {
        name: files.exclude_files(spark.read.text(path, lineSep="\n"), skip)
        for name, path in paths.items()
    }
    derived_columns = {
        "line_id": monotonically_increasing_id(),
        "is_odd": expr(
            """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
        ),
        "is_blank": is_blank(),
    }
    lines = union_with_source(
        "dataset", {name: scan.selectExpr(*line_exprs) for name, scan in scans.items()}
    )
    lines = staged(lines.withColumns(derived_columns))
    numbered = _numbered(lines)
    records = (
        numbered
        if lines.filter("is_odd").isEmpty()
        else _merge_multiline_records(numbered)
    )
    return records.select(_COLUMNS).withColumn("line_text", _strip_carriage_return())


def _strip_carriage_return() -> Column:
    return expr(
        r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    )


def _numbered(lines: DataFrame) -> DataFrame:
    """Add line numbers and header flags. Each file block's numbering is offset by the preceding blocks' line counts."""
    blocks = lines.groupBy(*_FILE_KEYS, "block").agg(
        count("*").alias("lines"),
        count_if("is_odd").alias("odd"),
        F.max("line_id").alias("last_id"),
        expr("min(line_id) FILTER (WHERE NOT is_blank) AS filled_id"),
    )
    cumulative_window = Window.partitionBy(_FILE_KEYS).orderBy("block")
    offsets = blocks.select(
        *_FILE_KEYS,
        "block",
        (F.sum("lines").over(cumulative_window) - col("last_id")).alias("shift"),
        (F.sum("odd").over(cumulative_window) - col("odd")).alias("odd_before"),
        first("filled_id", ignorenulls=True).over(cumulative_window).alias("header_id"),
    )
    with_offsets = Lookup(offsets, [*_FILE_KEYS, "block"]).attach(lines)
    return with_offsets.withColumns(
        {"line_no": expr("line_id + shift"), "is_header": expr("line_id <=> header_id")}
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each candidate multiline record.

    A span starts at a line with an odd quote count that opens a quoted field, and ends at the next such line if it
    closes the field. Some lines can do both. When two spans share a line, the one preceded by an even number of
    odd-quote lines is kept, since that holds for every span in a well-formed file.
    """
    text = _strip_carriage_return()
    block_window = Window.partitionBy(*_FILE_KEYS, "block").orderBy("line_no")
    odd_quote_lines = lines.filter("is_odd").withColumns(
        {"opens": opens_quoted_field(text), "closes": closes_quoted_field(text)}
    )
    odd_quote_lines = odd_quote_lines.withColumn(
        "place", col("odd_before") + row_number().over(block_window) - 1
    )
    neighbors = odd_quote_lines.selectExpr(
        "*", "explode(array(-1, 0, 1, 2)) AS step"
    ).groupBy(*_FILE_KEYS, expr("place - step AS place"))
    spans = neighbors.agg(
        expr("max(line_no) FILTER (WHERE step = 0 AND opens) AS first"),
        expr("max(line_no) FILTER (WHERE step = 1 AND closes) AS last"),
        expr(
            "count_if(step = -1 AND opens OR step = 0 AND closes) = 2 AS shares_first"
        ),
        expr("count_if(step = 1 AND opens OR step = 2 AND closes) = 2 AS shares_last"),
    )
    span_filter = f"last - first < {_MAX_RECORD_LINES} AND (place % 2 = 0 OR NOT (shares_first OR shares_last))"
    return spans.filter(span_filter).select(*_FILE_KEYS, "first", "last")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each well-formed span whose field count matches its file's header into one record. Keep other lines."""

    def build_span_lookup(spans: DataFrame) -> Lookup:
        return Lookup(
            spans.selectExpr("*", "explode(sequence(first, last)) AS line_no"),
            [*_FILE_KEYS, "line_no"],
        )

    field_count = array_size(split_fields(_strip_carriage_return()))
    header_field_counts = Lookup(
        lines.filter("is_header").select(*_FILE_KEYS, field_count.alias("width")),
        _FILE_KEYS,
    )
    merged = (
        build_span_lookup(_find_multiline_spans(lines))
        .attach(lines, "inner")
        .groupBy(*_FILE_KEYS, "first", "last")
        .agg(
            min_by("line_id", "line_no").alias("line_id"),
            F.min("line_no").alias("line_no"),
            expr(
                r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n') AS line_text"
            ),
            F.max("is_header").alias("is_header"),
        )
    )
    multiline_records = staged(
        header_field_counts.attach(merged).filter(
            field_count == coalesce("width", field_count)
        )
    )
    single_lines = build_span_lookup(
        multiline_records.select(*_FILE_KEYS, "first", "last")
    ).attach(lines, "anti")
    return single_lines.select(_COLUMNS).unionByName(multiline_records.select(_COLUMNS))
