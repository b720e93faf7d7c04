"""Queries that run the text operators on a data directory, replacing large outputs with digests."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchyard.llm import exact, jaccard, lines, mixing, pieces, quality, secrets, urls
from matchyard.llm.columns import word_count
from matchyard.runtime import spool, repartition_small_scan
from matchyard.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3
PIECE_MODEL_FILENAME = "piece_bpe_32k.model"
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the model path in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILENAME
    )


def held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and return the word count `taken` per document."""
    docs = read(spark, data_dir)
    doc_sizes = spool(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mixing.mix_sources(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the base-rule matches.

    Base-rule spans cover the whole match, so an assignment's span starts at the variable name.
    """
    base_rules = [replace(rule, whole_match=True) for rule in secrets.BASE_RULES]
    docs = repartition_small_scan(read(spark, data_dir), "doc_id")
    scanned_docs = secrets.find_secrets(
        docs, [*base_rules, *secrets.FORMAT_RULES], keep=["doc_id"]
    )
    base_kinds = [rule.kind for rule in base_rules]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = repartition_small_scan(read(spark, data_dir), "doc_id")
    return pieces.encode_and_decode(docs, piece_model_path(), keep=["doc_id"]).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.group_near_duplicates(read(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its template's thin-content rate."""
    classified = urls.classify_urls(
        read(spark, data_dir, "pages"), urls.is_thin_content("html"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the highest id in each group as kept."""
    groups = exact.group_exact_duplicates(read(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels."""
    docs = repartition_small_scan(read(spark, data_dir), "doc_id")
    model = quality.fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(~held_out())
    )
    return model.score(docs, keep=["doc_id"]).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def line_template_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in five or more documents."""
    return lines.drop_recurring_lines(read(spark, data_dir).select("doc_id", "text"))
