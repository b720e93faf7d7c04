"""URL filtering using explicit rules and a path-template tree learned from labelled pages.

For each host, the tree generalises paths in three steps:

1. Replace numbers with `{n}` and long hexadecimal ids with `{id}`.
2. Replace segments that are rare at their depth among the host's pages with `*`.
3. Merge sibling branches into `*` when their bad-page rates do not differ significantly from the
   pooled rate of all siblings.

Templates are blocked based on purity: the fraction of bad labels, smoothed towards the host's rate,
which is in turn smoothed towards the global rate. Pages are pre-aggregated by path, and the tree is
built from those counts with joins and aggregations, so no host has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchyard.llm.columns import lower_ascii, null_to_empty, unpack_struct, word_count
from matchyard.operators.joins import lookup_join
from matchyard.runtime import spool

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase `host` and its subdomains, matched by `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PathTree:
    min_pages: int = 3
    """Segments with fewer pages than this become wildcards."""
    max_deviations: float = 2.0
    """Sibling branches within this many standard deviations of their pooled bad-page rate merge."""
    prior_weight: float = 5.0
    """The weight of the smoothing prior, as a pseudo-count of labels."""
    block_purity: float = 0.8
    """Templates with at least this purity are blocked."""


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host between the first `://` and `/`, `?` or `#`; empty if none."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def is_thin_content(html: Column | str, min_words: int = 100) -> Column:
    """Return a heuristic label: fewer than `min_words` words outside tags. Null if `html` is null."""
    visible_text = F.regexp_replace(html, "<[^<>]*>", " ")
    return F.when(F.isnotnull(html), word_count(visible_text) < min_words)


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    tree: PathTree = PathTree(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` columns to `pages(url)`.

    `is_bad` is the page label, or null for unlabelled pages. The longest matching rule sets the
    verdict, with ties going to the earlier rule. If no rule matches, template purity is used. URLs
    that are null or lack `://` get an empty host and path and are classified normally. Duplicate
    rows are counted separately. Existing columns with the added names are overwritten, and empty
    input gives empty output.
    """
    parsed_pages = _parse_urls(pages, is_bad)
    templates = build_path_templates(pages, is_bad, tree).select(
        "host", "shape", "template", "purity"
    )
    scored_pages = lookup_join(parsed_pages, templates, ["host", "shape"])
    rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    template_verdict = F.when(F.col("purity") >= tree.block_purity, BLOCK).otherwise(
        ALLOW
    )
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], template_verdict),
        "template": F.col("template"),
        "purity": F.col("purity"),
    }
    return scored_pages.select(*unpack_struct("row", pages.columns, new_columns))


def build_path_templates(
    pages: DataFrame, is_bad: Column, tree: PathTree = PathTree()
) -> DataFrame:
    """Return the `template` and its `purity` for each `host` and normalised path (`shape`)."""
    shape_counts = spool(
        _parse_urls(pages, is_bad)
        .groupBy("host", "shape")
        .agg(
            F.count("*").alias("pages"),
            F.count("bad").alias("labelled"),
            F.count_if("bad").alias("bad"),
        )
        .withColumn("template", F.col("shape"))
    )
    templates = spool(
        _merge_similar_segments(
            spool(_generalise_rare_segments(shape_counts, tree)), tree
        )
    )

    def smooth_bad_rate(prior: Column) -> Column:
        return (F.col("bad") + tree.prior_weight * prior) / (
            F.col("labelled") + tree.prior_weight
        )

    (global_rate,) = shape_counts.selectExpr(
        "coalesce(sum(bad) / (sum(labelled) + 1), 0)"
    ).first()
    host_priors = _sum_counts(shape_counts, "host").select(
        "host", smooth_bad_rate(F.lit(global_rate)).alias("prior")
    )
    purities = lookup_join(
        _sum_counts(templates, "host", "template"), host_priors, ["host"]
    ).select("host", "template", smooth_bad_rate(F.col("prior")).alias("purity"))
    return spool(
        lookup_join(templates.drop(*_COUNT_COLUMNS), purities, ["host", "template"])
    )


def _parse_urls(pages: DataFrame, is_bad: Column) -> DataFrame:
    masked_path = F.regexp_replace(
        extract_path("url"), "[0-9a-fA-F][0-9a-fA-F-]{15,}", "{id}"
    )
    return pages.select(
        F.struct("*").alias("row"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        F.regexp_replace(masked_path, "[0-9]+", "{n}").alias("shape"),
        is_bad.cast("boolean").alias("bad"),
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & path.startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, longest_first), no_match)


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _explode_segments(shape_counts: DataFrame) -> DataFrame:
    """Explode templates into one row per `segment`, with its `depth` and `parent` path hash."""
    exploded = shape_counts.select(
        "*", F.posexplode(F.split("template", "/")).alias("depth", "segment")
    )
    parent_hash = F.expr("xxhash64(depth, substring_index(template, '/', depth))")
    return exploded.withColumn("parent", parent_hash).drop("template")


def _apply_wildcards(segments: DataFrame, is_variable: Column) -> DataFrame:
    """Rebuild templates from their segments, substituting `*` where `is_variable` is true."""
    name = F.when(is_variable, "*").otherwise(F.col("segment"))
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("depth", name.alias("name")))
    )
    template = F.array_join(sorted_segments["name"], "/")
    return segments.groupBy("host", "shape", *_COUNT_COLUMNS).agg(
        template.alias("template")
    )


def _generalise_rare_segments(shape_counts: DataFrame, tree: PathTree) -> DataFrame:
    segments = _explode_segments(shape_counts)
    join_keys = ["host", "depth", "segment"]
    support = segments.groupBy(*join_keys).agg(F.sum("pages").alias("support"))
    is_rare = (F.col("support") < tree.min_pages) & (F.col("segment") != "")
    return _apply_wildcards(lookup_join(segments, support, join_keys), is_rare)


def _merge_similar_segments(shape_counts: DataFrame, tree: PathTree) -> DataFrame:
    segments = _explode_segments(shape_counts)
    parent_keys = ["host", "parent"]
    branch_counts = _sum_counts(segments, *parent_keys, "segment")
    pooled_rates = _sum_counts(branch_counts, *parent_keys).selectExpr(
        *parent_keys, "try_divide(bad, labelled) AS share"
    )
    expected_bad = F.col("labelled") * F.col("share")
    stddev = F.sqrt(expected_bad * (1 - F.col("share")))
    is_similar = F.abs(F.col("bad") - expected_bad) <= tree.max_deviations * stddev
    similar_branches = spool(
        lookup_join(branch_counts, pooled_rates, parent_keys)
        .filter(is_similar)
        .select(*parent_keys, "segment")
    )
    merge_candidates = lookup_join(
        similar_branches,
        similar_branches.groupBy(*parent_keys).agg(F.count("*").alias("similar")),
        parent_keys,
    )
    return _apply_wildcards(
        lookup_join(segments, merge_candidates, [*parent_keys, "segment"]),
        F.col("similar") > 1,
    )
