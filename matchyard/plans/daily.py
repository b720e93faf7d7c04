"""The daily pipeline: load raw tables, build models and run data tests."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchyard.operators.assertions import count_rows
from matchyard.plans.build import build_models
from matchyard.plans.loading import load_all
from matchyard.plans.models import select_models
from matchyard.plans.warehouse import Warehouse
from matchyard.quality.data_tests import run_data_tests
from matchyard.runtime import create_local_df
from matchyard.schemas import STRING, LONG, fields

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = fields(name=STRING, rows_added=LONG, row_count=LONG, failed_tests=LONG)
RUNS_SCHEMA = fields(verdict=STRING, error=STRING)


@dataclass(frozen=True)
class DailyRun:
    """Run result: one `summary` row per raw table and model, and whether all data tests passed."""

    summary: DataFrame
    passed: bool


def run_daily(
    warehouse: Warehouse, responses: DataFrame, models: Iterable[str] | None = None
) -> DailyRun:
    """Load landed responses, then build and test the given models (default: all).

    Models are built only after every load has committed. The run is safe to retry after an error:
    committed loads are no-ops and the rest catch up. Test failures do not roll back tables.
    Every run records its status in the `runs` audit table: 'passed', 'failed' or 'error'.
    """
    names = [model.name for model in select_models(models)]
    try:
        loads = load_all(warehouse, responses)
        built = build_models(warehouse, names)
        results = run_data_tests(warehouse, names, just_built=built)
    except Exception as error:
        causes = error.exceptions if isinstance(error, ExceptionGroup) else []
        error_message = "; ".join(map(str, [error, *causes]))
        log.error("the run stopped: %s", error_message)
        _record_run(warehouse, "error", error_message)
        raise

    raw_counts = dict(
        count_rows({name: warehouse.read(name) for name in loads}).collect()
    )
    rows = [(name, load.rows, raw_counts[name], 0) for name, load in loads.items()]
    rows += [
        (name, None, results.row_counts[name], results.failed_tests[name])
        for name in names
    ]
    summary = warehouse.record(
        "run_tables", create_local_df(warehouse.spark, rows, SUMMARY_SCHEMA)
    )
    _record_run(warehouse, "passed" if results.passed else "failed")
    return DailyRun(summary, results.passed)


def _record_run(warehouse: Warehouse, status: str, error: str | None = None) -> None:
    warehouse.record(
        "runs", create_local_df(warehouse.spark, [(status, error)], RUNS_SCHEMA)
    )
