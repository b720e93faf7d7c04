"""A quality classifier that feeds pooled random-indexing word vectors to a small calibrated network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.llm.batches import to_list_array, map_texts
from matchyard.llm.network import Network, fit_network
from matchyard.llm.word_vectors import (
    learn_vectors,
    pool_word_vectors,
    pooled_dimension,
)

MAX_EXAMPLES = 20_000

# Round scores to hide floating-point differences that can depend on the batch size.
_SCORE_DECIMALS = 9


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add a `score` column with the probability of label 1, based only on the full `text`.

        Null, empty and blank texts are all scored as text with no words. Duplicate rows are
        preserved and empty input gives empty output. The `keep` columns (default: all) are
        retained, except for an existing `score` column.
        """

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            probabilities = self.network.probabilities(
                pool_word_vectors(texts, self.vectors)
            )
            return [pa.array(probabilities.round(_SCORE_DECIMALS))]

        return map_texts(docs, score_batch, "score double", keep)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> QualityModel:
    """Train word vectors on all `docs` and fit the network on `labels(doc_id, quality)`.

    The network is fitted on a seeded sample of at most `max_examples` labelled documents. Only
    labels 0 and 1 are used. Ids that are null, have conflicting labels or do not match exactly one
    document are excluded. If either class is missing, the model predicts a constant score: the
    smoothed proportion of label 1.
    """
    vectors = learn_vectors(docs, seed=seed)
    feature_dim = pooled_dimension(vectors)

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                pool_word_vectors(texts, vectors).ravel(),
                feature_dim * np.arange(len(texts) + 1),
            )
        ]

    sample = _sample_labelled_docs(docs, labels, max_examples, seed)
    labelled_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = map_texts(
        labelled_docs, extract_features, "features array<float>", ["draw", "label"]
    ).toArrow()
    examples = examples.sort_by("draw")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, feature_dim)
    )
    return QualityModel(
        vectors, fit_network(features, examples["label"].to_numpy(), seed)
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` ids unique in `docs`, with their `label` and random key `draw`."""
    consistent_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
    )
    unique_ids = docs.groupBy("doc_id").count().filter("count = 1")
    candidates = consistent_labels.join(unique_ids, "doc_id").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    return (
        candidates.select("doc_id", "label", "draw").orderBy("draw").limit(sample_size)
    )
