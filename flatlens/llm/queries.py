"""Predefined corpus queries. Each takes a session and a directory of Parquet tables, and processes all their rows."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from flatlens.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    pieces,
    quality,
    simhash,
    substring_dedup,
    top_k,
    toxicity,
)
from flatlens.llm.piece_model import PieceModel, load_piece_model
from flatlens.sources import files

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3

# License notices that ``license_report`` counts and locates. All others are reported by label only.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece BPE model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_piece_model(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
        )
    )


def fit_default_quality_model(
    documents: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit a quality model on the documents using the labels in ``data_dir``, holding out a third of them."""
    labels = read_table(documents.sparkSession, data_dir, "labels").filter(
        ~_is_in_fold(1, of=3)
    )
    return quality.fit_quality_model(
        documents, labels.selectExpr("doc_id", "quality AS label")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain, verbatim or with up to 15% of the words edited.

    ``shared_excerpts`` is a comma-separated list of the matched excerpts that also occur in other items.
    See ``benchmark_overlaps``.
    """
    matches = decontamination.trace_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches.withColumn(
        "shared_excerpts", array_join(col("shared_excerpts").cast("array<string>"), ",")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each excerpt shared by benchmark items, the item it is attributed to, and all items that contain it."""
    overlaps = decontamination.find_shared_excerpts(
        read_table(spark, data_dir, "benchmark")
    )
    return overlaps.withColumn("excerpt", col("excerpt").cast("string"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it is in the holdout set."""
    documents = _read_documents(spark, data_dir)
    scored = quality.score_quality(
        documents, fit_default_quality_model(documents, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_in_fold(1, of=3).alias("held_out"),
        "score",
        _predicted_label(QUALITY_THRESHOLD),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether it is in the 25% holdout set."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_in_fold(2, of=4)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's dominant language and its fraction of the words, holding out 25% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    model = language.fit_language_model(
        documents, documents.filter(~held_out).selectExpr("doc_id", "lang AS label")
    )
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that also occur in an earlier document."""
    return line_dedup.remove_shared_lines(_read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word windows, and a digest of the remaining words."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir), window_words=35
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded = pieces.encode_and_decode(
        _read_documents(spark, data_dir), load_default_piece_model(tokenizer_dir)
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k.top_k_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, restrictiveness score, and positions of the three most common notices."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_notices
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        array_join("expressions", "; ").alias("expressions"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
