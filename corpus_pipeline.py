"""Five-stage pipeline from raw documents to training tokens. Each stage consumes the previous stage's full output.

A stage takes the session, the documents and the directory containing the ``labels`` and ``benchmark`` tables. All but
the last preserve the input schema, including extra columns. Null and empty texts are dropped in the first stage and
duplicate rows in the third; a stage that still receives them handles them as its operator documents. Empty input
produces empty output.
"""

import argparse
import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from flatlens import __version__
from flatlens.frames import create_small_dataframe, temp_column_name
from flatlens.llm import decontamination, line_dedup, pieces, quality, simhash
from flatlens.llm.queries import (
    QUALITY_THRESHOLD,
    read_table,
    load_default_piece_model,
    fit_default_quality_model,
)
from flatlens.session import build_session
from flatlens.sources import files
from flatlens.sources.scratch import scratch_scope, staged
from flatlens.sources.warehouse import Layer

_INPUTS = ("documents", "labels", "benchmark")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the threshold."""
    model = fit_default_quality_model(docs, sf_dir)
    meets_threshold = col("score") >= QUALITY_THRESHOLD
    return _apply_preserving_schema(
        docs, lambda df: quality.score_quality(df, model).filter(meets_threshold)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in an earlier document and recompute ``n_chars``. No rows are dropped."""
    deduped_df = _apply_preserving_schema(docs, line_dedup.remove_shared_lines)
    return deduped_df.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ``ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the original text)."""
    temp_col = temp_column_name()
    encoded_df = pieces.encode_and_decode(
        docs.withColumnRenamed("decoded", temp_col), load_default_piece_model()
    )
    metrics = {
        "n_tokens": size("ids").cast("long"),
        "lossless": col("decoded") == coalesce("text", lit("")),
    }
    return (
        encoded_df.withColumns(metrics)
        .drop("decoded")
        .withColumnRenamed(temp_col, "decoded")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's output to ``output_dir/STAGE.parquet``; report its row count and whether it was ``reused``.

    Stages that already completed on the same input files are skipped, so an interrupted run resumes where it left off.
    """
    output_layer = Layer(spark, output_dir, "parquet")
    fingerprint = _fingerprint_inputs(spark, input_dir)
    docs = read_table(spark, input_dir, "documents")
    reused = True
    report_rows = []
    for name, stage in STAGES:
        reused = reused and output_layer.origin(name) == fingerprint
        if not reused:
            with scratch_scope(spark):
                output_layer.write(name, stage(spark, docs, input_dir), fingerprint)
        docs = output_layer.read(name)
        report_rows.append((name, output_layer.size(name).rows, reused))
    return create_small_dataframe(
        spark, report_rows, "stage string, rows long, reused boolean"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``build`` from the command line and show its report."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens, resuming a stopped run."
    )
    parser.add_argument(
        "--input",
        required=True,
        help=f"the folder with the Parquet tables {', '.join(_INPUTS)}",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    build(build_session("corpus-pipeline"), args.input, args.output).show(
        truncate=False
    )


def _fingerprint_inputs(spark: SparkSession, input_dir: str) -> str:
    """Return a hash that changes whenever an input file or the library version changes."""
    versions = files.get_file_versions(
        spark, [files.join(input_dir, f"{name}.parquet") for name in _INPUTS]
    )
    return hashlib.sha256(
        repr([__version__, *sorted(versions.items())]).encode()
    ).hexdigest()


def _apply_preserving_schema(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator and drop the columns it adds. Pass-through columns get temporary names to avoid collisions."""
    aliases = [
        name if name in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    return operator(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


if __name__ == "__main__":
    main()
