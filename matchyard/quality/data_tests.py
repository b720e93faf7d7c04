"""Run declared data tests against the models built in a warehouse."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from matchyard.operators.assertions import key_health, find_null_violations
from matchyard.operators.reshape import union_all
from matchyard.plans.models import MODELS, Model, Table, staging_name
from matchyard.plans.warehouse import Warehouse
from matchyard.runtime import create_local_df
from matchyard.schemas import RAW_TABLES, STRING, LONG, fields

log = logging.getLogger(__name__)

RESULTS = fields(
    model=STRING,
    column_name=STRING,
    test_name=STRING,
    failures=LONG,
    passed=BooleanType(),
    run_passed=BooleanType(),
)


@dataclass(frozen=True)
class Verdict:
    """Result of a data test run. `report` has one row per test."""

    report: DataFrame
    failed_tests: Counter[str]
    row_counts: dict[str, int]

    @property
    def passed(self) -> bool:
        return not self.failed_tests


def _collect_key_health(
    warehouse: Warehouse, models: Sequence[Model], just_built: Iterable[str]
) -> dict[str, Row]:
    """Collect `key_health` metrics for each model.

    A view reuses the scan of its materialized copy if that copy was just built.
    """
    built_tables = [
        MODELS[name] for name in just_built if isinstance(MODELS[name], Table)
    ]
    table_by_view = {
        table.copy_of: table.name for table in built_tables if table.copy_of
    }
    source_by_model = {
        model.name: table_by_view.get(model.name, model.name) for model in models
    }
    not_null_by_source = defaultdict(set)
    for model in models:
        not_null_by_source[source_by_model[model.name]].update(model.not_null)

    summary_dfs = []
    for name, columns in not_null_by_source.items():
        unique_key = MODELS[name].unique
        summary_df = key_health(
            warehouse.read(name), [unique_key] if unique_key else [], sorted(columns)
        )
        summary_dfs.append(summary_df.withColumn("source", F.lit(name)))
    metrics_by_source = {row.source: row for row in union_all(summary_dfs).collect()}
    return {name: metrics_by_source[source] for name, source in source_by_model.items()}


def run_data_tests(
    warehouse: Warehouse,
    names: Iterable[str] = tuple(MODELS),
    just_built: Iterable[str] = (),
) -> Verdict:
    """Run the named models' declared tests, in at most one scan per model, and record the results.

    `just_built` lists the models built since the last load. If one of them materializes a staging
    view, the view is tested against that table to avoid deduplicating the full raw table again.

    Test failures do not abort the run. Each row in the `test_results` audit table includes the
    overall run status, which is failed if any test fails.
    """
    models = [MODELS[name] for name in names]
    metrics_by_model = _collect_key_health(warehouse, models, just_built)
    results = []
    for model in models:
        metrics = metrics_by_model[model.name]
        if model.unique:
            results.append((model.name, model.unique, "unique", metrics.repeated_keys))
        results += [
            (model.name, column, "not_null", metrics.nulls[column])
            for column in model.not_null
        ]

    failed_tests = Counter(model for model, _, _, failures in results if failures)
    if failed_tests:
        log.warning(
            "%d of %d data tests failed: %s",
            failed_tests.total(),
            len(results),
            dict(failed_tests),
        )
    rows = [(*result, result[-1] == 0, not failed_tests) for result in results]
    report_df = warehouse.record(
        "test_results", create_local_df(warehouse.spark, rows, RESULTS)
    )
    row_counts = {name: row.row_count for name, row in metrics_by_model.items()}
    return Verdict(report_df.drop("run_passed"), failed_tests, row_counts)


def check_grain(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Check that each model's grain columns form a non-null, unique key."""
    metrics_df = union_all(
        key_health(warehouse.read(name), MODELS[name].grain).selectExpr(
            f"'{name}' AS model", "row_count", "null_key_rows", "repeated_keys"
        )
        for name in names
    )
    return metrics_df.withColumn(
        "passed", F.expr("null_key_rows = 0 AND repeated_keys = 0")
    )


def find_staging_null_failures(warehouse: Warehouse) -> DataFrame:
    """Return staging rows that fail a not-null test, with `ingested_at` to trace their load."""
    failure_dfs = []
    for table in RAW_TABLES.values():
        model = MODELS[staging_name(table)]
        failure_dfs.append(
            find_null_violations(warehouse.read(model.name), model.not_null).selectExpr(
                f"'{model.name}' AS model",
                "column_name",
                f"{table.key[0]} AS record_id",
                f"{table.second_id} AS roster_team_id",
                "ingested_at",
            )
        )
    return union_all(failure_dfs)
