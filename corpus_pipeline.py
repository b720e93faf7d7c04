"""Five-stage pipeline that turns raw documents into token IDs for a training mix.

Each stage consumes the previous stage's output. Its result is written to Parquet and read back, so
executor loss only recomputes the current stage. All stages except the last preserve the input
columns and keep `n_chars` up to date. Null and empty texts pass through every stage, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchyard.llm import jaccard, lines, mixing, pieces, quality, queries
from matchyard.llm.columns import WORD_PATTERN, unpack_struct, word_count
from matchyard.runtime import spool, repartition_small_scan


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on `labels` in `sf_dir`."""
    docs = repartition_small_scan(docs, "doc_id")
    labels = queries.read(spark, sf_dir, "labels").filter(~queries.held_out())
    model = quality.fit_quality_model(docs, labels)
    scored = model.score(docs.select(F.struct("*").alias("row"), "text"), keep=["row"])
    return scored.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate recurring lines and drop documents left with no words as a result.

    The first document containing a line keeps it; otherwise heavily duplicated text would be lost.
    """
    packed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    cleaned = lines.drop_recurring_lines(packed, keep_first=True)
    updated_cols = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = F.length("text").cast("bigint")
    is_unchanged_or_has_words = (F.col("n_dropped") == 0) | F.col("text").rlike(
        WORD_PATTERN
    )
    return cleaned.filter(is_unchanged_or_has_words).select(
        *unpack_struct("row", docs.columns, updated_cols)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest ID in each group."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words."""
    docs_with_size = docs.select(
        F.struct("*").alias("row"), "doc_id", "source", word_count("text").alias("size")
    )
    mixed = mixing.mix_sources(
        docs_with_size, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )
    return mixing.explode_copies(mixed).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece `ids` and flag whether they decode to the original text."""
    hashed_docs = docs.select(
        "doc_id", "source", "text", F.expr("xxhash64(nvl(text, '')) AS text_hash")
    )
    model_path = queries.piece_model_path()
    return pieces.encode_and_decode(
        hashed_docs, model_path, ["doc_id", "source", "text_hash"]
    ).selectExpr(
        "doc_id",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "xxhash64(decoded) = text_hash AS round_trips",
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_recurring_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`."""
    docs = queries.read(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs
