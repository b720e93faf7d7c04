"""Merge variants of a line that generalisation alone assigns to different templates.

Each template has a representative line (`model`): the line whose fields have the highest support.
The template itself is unsuitable for comparison. Up to half of it is wildcards, so it would match
any line if wildcards counted as matches, and reject a line with a single edit if they did not.

Lines are joined to representatives on their probes (their rarest fields), so no leaf has to fit in
a single task and no similar representative is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.operators.joins import anti_join, lookup_join
from matchyard.runtime import spool

LINE_KEYS = ["leaf", "line_hash"]
TEMPLATE_KEYS = ["leaf", "template"]

_TOKEN_MISMATCHES = (
    "zip_with(split(masked, ' '), split(model, ' '), (own, other) -> own != other)"
)
_SIMILARITY_CONDITION = f"size(array_remove({_TOKEN_MISMATCHES}, false)) <= leeway"


def reassign_rare_templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return a new template (`adopted`) for lines whose template is in under `min_documents` documents.

    `lines` must be distinct and include the profile columns, `template` and its `documents` count.

    Each line is first compared with the top-ranked template that shares a probe with it. This
    resolves a group of near-duplicates with one comparison per line, and merges the group even if
    none of its templates is frequent. Unmatched lines fall back to the top-ranked frequent template
    with a similar representative.
    """
    is_frequent = F.col("documents") >= min_documents
    rare_lines = lines.filter(~is_frequent)
    representatives = spool(_rank_template_representatives(lines))

    def filter_similar(pairs: DataFrame) -> DataFrame:
        # Force a sort-merge join: near-duplicates compress so well that Spark would broadcast too many.
        line_texts = rare_lines.select(*LINE_KEYS, "masked", "leeway").hint("merge")
        targets = representatives.select("rank", "model", "adopted")
        return lookup_join(
            pairs.join(line_texts, LINE_KEYS), targets, ["rank"], "inner"
        ).filter(_SIMILARITY_CONDITION)

    best_rank = F.min("rank").alias("rank")
    best_by_probe = (
        _explode_probes(representatives, "rank").groupBy("probe").agg(best_rank)
    )
    candidates = lookup_join(
        _explode_probes(rare_lines, *LINE_KEYS), best_by_probe, ["probe"], "inner"
    )
    initial_matches = spool(
        filter_similar(candidates.groupBy(*LINE_KEYS).agg(best_rank)).select(
            *LINE_KEYS, "adopted"
        )
    )

    unmatched = _explode_probes(
        anti_join(rare_lines, initial_matches, LINE_KEYS), *LINE_KEYS
    )
    pairs = (
        unmatched.join(
            _explode_probes(representatives.filter(is_frequent), "rank"), "probe"
        )
        .drop("probe")
        .distinct()
    )
    fallback_matches = (
        filter_similar(pairs)
        .groupBy(*LINE_KEYS)
        .agg(F.min_by("adopted", "rank").alias("adopted"))
    )
    return initial_matches.unionByName(spool(fallback_matches))


def _rank_template_representatives(lines: DataFrame) -> DataFrame:
    """Return each template's representative and unique `rank`: most documents, then highest support."""
    sort_key = F.expr("struct(-support AS rarity, crc32(masked) AS draw, line_hash)")
    best_line = F.min_by(
        F.struct(sort_key.alias("order"), "masked", "probes"), sort_key
    ).alias("best")
    representatives = lines.groupBy(*TEMPLATE_KEYS, "documents").agg(best_line)
    return representatives.selectExpr(
        "struct(-documents AS scarcity, best.order AS order, leaf) AS rank",
        "documents",
        "template AS adopted",
        "best.masked AS model",
        "best.probes AS probes",
    )


def _explode_probes(df: DataFrame, *id_columns: str) -> DataFrame:
    return df.select(*id_columns, F.explode("probes").alias("probe"))
