"""Test line templates against handwritten cases and a Python reference. Log lines are synthetic."""

import random
import re
from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import pytest

from matchyard.llm import queries
from matchyard.llm.lines import drop_recurring_lines, find_recurring_templates
from matchyard.llm.template_tree import TemplateTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    generate_text,
    read_rows,
    split_words,
    with_conflicting_columns,
    write_documents,
)
from tests.support.compare import assert_rows_equal


def reference_fields(lines):
    fields = {}
    for line in filter(split_words, set(lines)):
        raw_tokens = split_words(line)
        is_variable = [re.search("[0-9@]|://", token) for token in raw_tokens]
        tokens = (
            raw_tokens
            if all(is_variable)
            else ["<*>" if v else t for t, v in zip(raw_tokens, is_variable)]
        )
        fields[line] = [
            (len(tokens), *tokens[:2], pos, t) for pos, t in enumerate(tokens)
        ]
    return fields, Counter(
        field for line_fields in fields.values() for field in line_fields
    )


def reference_templates(fields, support):
    def build_template(line_fields):
        ranked = sorted((support[field] for field in line_fields[2:]), reverse=True)
        min_support = ranked[ceil(len(ranked) / 2) - 1] if ranked else 0
        return tuple(
            field[-1] if support[field] >= min_support else "<*>"
            for field in line_fields
        )

    return {line: build_template(line_fields) for line, line_fields in fields.items()}


def reference_adopted_templates(fields, support, templates, docs_by_template):
    def sort_key(line):
        tiebreaker = crc32(" ".join(field[-1] for field in fields[line]).encode())
        return (
            -len(docs_by_template[templates[line]]),
            -sum(map(support.get, fields[line])),
            tiebreaker,
        )

    def max_mismatches(line):
        return len(fields[line][2:]) // 2

    def rarest_fields(line):
        return set(sorted(fields[line], key=support.get)[: max_mismatches(line) + 1])

    exemplars = defaultdict(dict)
    for line in sorted(fields, key=sort_key):
        exemplars[fields[line][0]].setdefault(templates[line], line)
    for line in (line for line in fields if len(docs_by_template[templates[line]]) < 5):
        leaf_exemplars = exemplars[fields[line][0]].values()
        candidates = [
            exemplar
            for exemplar in leaf_exemplars
            if len(docs_by_template[templates[exemplar]]) >= 5
        ]
        candidates += [
            exemplar
            for exemplar in leaf_exemplars
            if rarest_fields(line) & rarest_fields(exemplar)
        ][:1]
        for exemplar in candidates:
            if len(set(fields[line]) - set(fields[exemplar])) <= max_mismatches(line):
                yield line, templates[exemplar]
                break


def reference_docs_by_template(lines, templates):
    docs_by_template = defaultdict(set)
    for doc_id, doc_lines in lines.items():
        for line in doc_lines & templates.keys():
            docs_by_template[templates[line]].add(doc_id)
    return docs_by_template


def reference_cleaned_docs(texts):
    lines = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    fields, support = reference_fields(
        line for doc_lines in lines.values() for line in doc_lines
    )
    templates = reference_templates(fields, support)
    adopted = dict(
        reference_adopted_templates(
            fields, support, templates, reference_docs_by_template(lines, templates)
        )
    )
    templates |= adopted
    docs_by_template = reference_docs_by_template(lines, templates)
    for doc_id, doc_lines in lines.items():
        retained_lines = [
            line for line in doc_lines if len(docs_by_template[templates.get(line)]) < 5
        ]
        yield doc_id, "\n".join(retained_lines), len(doc_lines), len(doc_lines) - len(
            retained_lines
        )


def test_masks_variable_fields_and_preserves_prose(spark):
    names = ["ann", "bob", "cy"]
    topics = [generate_text(seed, 1) for seed in range(30)]
    bodies = [
        f"Posted by {generate_text(seed, 6)}\n\n{generate_text(seed, 30)}"
        for seed in range(30)
    ]
    texts = [
        f"Page {n} of 30\n{body}\nPosted by {names[n % 3]} in the forum for {topics[n]}\r"
        for n, body in enumerate(bodies)
    ]
    docs = documents(spark, texts)
    expected = [("Page <*> of <*>", 30), ("Posted by <*> in the forum for <*>", 30)]
    assert_rows_equal(find_recurring_templates(docs), expected)
    assert_rows_equal(
        drop_recurring_lines(docs), [(n, body, 5, 2) for n, body in enumerate(bodies)]
    )


def replace_words(line, positions, seed):
    replacements = dict(
        zip(positions, generate_text(seed, len(positions)).upper().split())
    )
    return " ".join(
        replacements.get(pos, word) for pos, word in enumerate(line.split())
    )


@pytest.mark.parametrize("copies", [50, 200, 1000])
def test_drops_all_variants_in_large_near_duplicate_group(spark, copies):
    rng = random.Random(copies)
    line = f"It was {generate_text(-1, 47)}"
    variants = [replace_words(line, [rng.randrange(2, 49)], n) for n in range(copies)]
    unrelated = [f"It was {generate_text(n + 2, 47)}" for n in range(copies)]
    docs = documents(spark, map("\n".join, zip(variants, unrelated)))
    assert_rows_equal(
        drop_recurring_lines(docs),
        [(n, text, 2, 1) for n, text in enumerate(unrelated)],
    )


def test_keep_first_deduplicates_variants_with_distinct_templates(spark):
    variants = [replace_words(generate_text(1, 60), [2 + n], n) for n in range(50)]
    cleaned = drop_recurring_lines(
        documents(spark, variants), keep_first=True, shard_bytes=2000
    )
    assert_rows_equal(
        cleaned.select("doc_id", "text"), list(enumerate([variants[0], *[""] * 49]))
    )


def test_line_matches_any_recurring_template_sharing_half_its_tokens(spark):
    texts = (
        ["It was a b c d"] * 9
        + ["It was e f g h"] * 5
        + ["It was a f g x", "It was y b z h"]
    )
    cleaned = drop_recurring_lines(documents(spark, [*texts, "It was q r c s"]))
    assert_rows_equal(cleaned.filter("n_dropped = 0").select("doc_id"), [(15,), (16,)])


def test_threshold_counts_distinct_documents_not_lines(spark):
    rows = [
        (0, "chorus\n" * 9),
        *[(1, "repeated row")] * 5,
        *((n, "thrice") for n in range(2, 5)),
    ]
    rows += [(n, f"{n} {n}.5") for n in range(5, 12)]
    cleaned = drop_recurring_lines(documents(spark, rows), min_documents=4)
    assert_rows_equal(cleaned.select("doc_id", "text"), rows)


def test_keep_first_preserves_lines_in_first_document(spark):
    cleaned = drop_recurring_lines(documents(spark, ["a b\nc"] * 3), 3, keep_first=True)
    assert_rows_equal(cleaned, [(0, "a b\nc", 2, 0), (1, "", 2, 2), (2, "", 2, 2)])


def test_handles_edge_case_texts_null_ids_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "menu\nfirst"),
        (None, "second\nmenu"),
        (50, "menu\n"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS N_Lines"
    )
    cleaned = drop_recurring_lines(docs, min_documents=3).collect()
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "first"),
        (None, "second"),
        (50, ""),
    ]
    assert_rows_equal([(row.doc_id, row.text) for row in cleaned], expected)
    assert all(map(clashes_survive, cleaned))
    assert [row.n_lines for row in cleaned if row.text is None] == [0]
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_preserves_rows_differing_only_in_passthrough_columns(spark):
    docs = documents(spark, ["menu\nfirst", "menu"]).selectExpr(
        "*", "explode(array(7, 8)) AS tag"
    )
    cleaned = drop_recurring_lines(docs, min_documents=2).select(
        "doc_id", "text", "tag"
    )
    assert_rows_equal(
        cleaned, [(0, "first", 7), (0, "first", 8), (1, "", 7), (1, "", 8)]
    )


@pytest.mark.parametrize(
    "shard_bytes", [400, 1 << 20], ids=["many shards", "few shards"]
)
def test_result_is_independent_of_shard_size(spark, shard_bytes):
    rng = random.Random(3)
    tokens = ["up", "down", "é", "node7", "<*>", "idle"]

    def generate_line():
        suffix = rng.choices(tokens, [9, 5, 3, 2, 1, 1], k=rng.randrange(8))
        return " ".join(
            [rng.choice(["link is", "link is", " disk\t42", "link"]), *suffix]
        )

    texts = ["\n".join(generate_line() for _ in range(3)) for _ in range(200)]
    expected = list(reference_cleaned_docs(dict(enumerate(texts))))
    assert {n_dropped for *_, n_dropped in expected} == {0, 1, 2, 3}
    assert_rows_equal(
        drop_recurring_lines(documents(spark, texts), shard_bytes=shard_bytes), expected
    )


def test_tree_depth_similarity_and_mask_are_configurable(spark):
    docs = documents(
        spark, [f"{name} left room 4 #{name}" for name in ("ann", "bob", "cy")]
    )
    flat_tree = TemplateTree(leading_tokens=0, similarity=0.8, variable="^#")
    assert_rows_equal(
        find_recurring_templates(docs, 3, flat_tree), [("<*> left room 4 <*>", 3)]
    )


def test_final_job_scans_documents_once_with_passthrough_columns(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = write_documents(
        tmp_path, [(n, f"menu\n{generate_text(n, 9)}", "web") for n in range(6)]
    )
    cleaned = drop_recurring_lines(queries.read(spark, data_dir)).drop("n_chars")
    assert [row.n_dropped for row in cleaned.collect()] == [1] * 6
    final_plan = (
        cleaned._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan parquet \[doc_id", final_plan)) == 1


def test_sample_documents_match_reference(spark, sample_dir):
    expected = list(
        reference_cleaned_docs(
            {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir)}
        )
    )
    assert_rows_equal(queries.line_template_dedup(spark, sample_dir), expected)
    assert any(n_dropped for *_, n_dropped in expected)
