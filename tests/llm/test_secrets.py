"""Test the secret-scanning automaton against Python's `re` module. All credentials are fake."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchyard.llm import queries
from matchyard.llm.automaton import LANE_BYTES, compile_patterns
from matchyard.llm.secrets import RULES, SecretRule, SecretScanner, find_secrets, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    read_rows,
    with_conflicting_columns,
)

# One fake credential per rule.
EXAMPLES = {
    "assign": "API_key' : \"hunter2222",
    "access": "AKIA" + "Z7" * 8,
    "hex": "0f" * 12,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n",
    "jwt": "eyJtYWRl.eyJ1cHVwdXB1cA.c2lnbmF0dXJl",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "1-" * 10,
    "stripe": "sk_test_" + "y" * 20,
    "google": "AIza" + "z" * 35,
    "bearer": "Authorization: Bearer " + "q" * 20,
    "url_login": "ftp://nobody:nothing@example.com",
}


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(RULES)


def by_regex(text, whole=()):
    matches = [
        (
            match.start(0 if rule.kind in whole else "secret"),
            rule_index,
            match.end("secret"),
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f"{rule.context}(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return [
        {"kind": RULES[n].kind, "start": start, "end": end}
        for start, n, end in sorted(matches)
    ]


@pytest.mark.parametrize("kind", EXAMPLES)
def test_each_rule_detects_its_example(scanner, kind):
    (matches,) = scanner.scan(pa.array([f"é🧿 {EXAMPLES[kind]} é"])).to_pylist()
    assert [secret["kind"] for secret in matches] == [kind]


def test_scan_matches_regex_on_random_secrets_and_near_misses(scanner):
    rng = random.Random(3)
    near_misses = [
        "token",
        "TOKEN=",
        "passwd",
        "=",
        ":",
        " ",
        "'",
        "AKIA",
        "abc",
        "é",
        "\n",
        "ſecret=",
    ]
    parts = [
        *EXAMPLES.values(),
        *(text[:-1] for text in EXAMPLES.values()),
        *near_misses * 4,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: swallowed",
        "a" * 5000,
        "secret" + " " * 3000 + "=" * 3000,
    ]
    assert scanner.scan(pa.array(texts)).to_pylist() == list(map(by_regex, texts))


@pytest.mark.parametrize(
    "pattern", ["(a|b)*abb", "a{2,4}b?", "(ab|a)(bc|c)+", "[^a]b*.", "(?i)A(|C)"]
)
def test_automaton_matches_regex_across_lane_boundaries(pattern):
    data = (
        bytes(random.Random(4).choices(b"abc", k=LANE_BYTES))
        + b"b" * 2 * LANE_BYTES
        + b"ca"
    )
    automaton = compile_patterns([pattern], anywhere=True, backwards=True)
    starts = automaton.accepts[
        automaton.states(np.frombuffer(data[::-1], np.uint8)), 0
    ][::-1]
    matcher = re.compile(pattern.encode())
    assert starts.tolist() == [
        bool(matcher.match(data, pos)) for pos in range(len(data))
    ]


def test_automaton_is_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).transitions) == 5
    assert len(compile_patterns(["a*a*(a|aa)*"]).transitions) == 2


@pytest.mark.parametrize("secret", [r"\bx", "x+?", r"(x)\1", "x*"])
def test_rejects_unsupported_patterns(secret):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", secret)])


def test_redacts_overlapping_secrets_once_and_preserves_passthrough_columns(spark):
    texts = [
        f"é token={EXAMPLES['hex']}x and {EXAMPLES['access']}!",
        EXAMPLES["hex"],
        "",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts * 2)).withColumn(
        "Secrets", F.lit("old")
    )
    redacted = (
        find_secrets(docs)
        .withColumn("text", redact(F.col("text"), F.col("secrets")))
        .collect()
    )
    expected = ["é token=[SECRET] and [SECRET]!", "[SECRET]", "", None]
    assert [row.text for row in redacted] == expected * 2
    assert all(map(clashes_survive, redacted))
    assert find_secrets(documents(spark, [])).collect() == []


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f"é🧿 Token = '{EXAMPLES['hex']}'",
        "password=short",
        EXAMPLES["bearer"],
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == [
        "assign:3:36,hex:12:36",
        "",
        "bearer:22:42",
        "",
    ]
    assert rows[0][1:5] == (1, 0, 1, sha256(b"assign:3:36,hex:12:36").hexdigest())


def test_sample_documents_match_reference(spark, sample_dir):
    def format_spans(secrets):
        return ",".join("{kind}:{start}:{end}".format(**secret) for secret in secrets)

    def build_expected_row(doc):
        kinds = ("assign", "access", "hex")
        matches = by_regex(doc["text"], whole=kinds)
        counts = [sum(secret["kind"] == kind for secret in matches) for kind in kinds]
        base_spans = format_spans(
            secret for secret in matches if secret["kind"] in kinds
        )
        return (
            doc["doc_id"],
            *counts,
            sha256(base_spans.encode()).hexdigest(),
            format_spans(matches),
        )

    rows = queries.secret_scan(spark, sample_dir).collect()
    assert sorted(rows) == sorted(map(build_expected_row, read_rows(sample_dir)))
    assert any(row.spans for row in rows)
