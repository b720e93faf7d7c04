"""Build warehouse models and report on the results."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, IntegerType

from matchyard.operators.assertions import count_rows
from matchyard.plans.models import MODELS, Table, View, depth, select_models
from matchyard.plans.warehouse import Warehouse
from matchyard.runtime import run_concurrently, create_local_df
from matchyard.schemas import STRING, LONG, fields

log = logging.getLogger(__name__)

BUILD_REPORT_SCHEMA = fields(
    model=STRING,
    materialization=STRING,
    depth=IntegerType(),
    row_count=LONG,
    has_rows=BooleanType(),
)
DATA_DICTIONARY_SCHEMA = fields(
    model=STRING,
    column_name=STRING,
    position=IntegerType(),
    data_type=STRING,
    materialization=STRING,
    row_count=LONG,
    in_grain=BooleanType(),
    tests=STRING,
    model_description=STRING,
    column_description=STRING,
)


def build_models(
    warehouse: Warehouse, names: Iterable[str] | None = None
) -> dict[str, int | None]:
    """Build the named models (default: all) and their upstream dependencies.

    Models whose inputs are ready are built concurrently. Views go first because they are cheap and
    unblock more tables. Returns the number of rows written per model, or None for views.
    """
    built: dict[str, int | None] = {}
    selected = select_models(names)
    while pending := {
        model.name: model for model in selected if model.name not in built
    }:
        ready = [
            model
            for model in pending.values()
            if pending.keys().isdisjoint(model.reads)
        ]
        views = [model for model in ready if isinstance(model, View)]
        jobs = {model.name: partial(model.build, warehouse) for model in views or ready}
        built |= run_concurrently(warehouse.spark, jobs)
    log.info("built %s", ", ".join(built))
    return built


def register_stored_tables(warehouse: Warehouse) -> list[str]:
    """Register the output of previous runs in the session catalog and return the models found."""
    warehouse.attach_logs()
    registered: list[str] = []
    for model in select_models():
        if isinstance(model, Table):
            is_available = model.table(warehouse).attach()
        elif is_available := all(
            name in registered for name in model.reads if name in MODELS
        ):
            model.build(warehouse)
        if is_available:
            registered.append(model.name)
    return registered


def record_build_report(
    warehouse: Warehouse, built: Mapping[str, int | None]
) -> DataFrame:
    """Count the rows in each built model, warn about empty models and save the report."""
    counts = dict(count_rows({name: warehouse.read(name) for name in built}).collect())
    if empty_models := [name for name in built if not counts[name]]:
        log.warning("these models are empty: %s", ", ".join(empty_models))
    report = [
        (
            name,
            MODELS[name].materialization,
            depth(name),
            counts[name],
            counts[name] > 0,
        )
        for name in built
    ]
    return warehouse.record(
        "builds", create_local_df(warehouse.spark, report, BUILD_REPORT_SCHEMA)
    )


def build_data_dictionary(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Return one row per column of the given built models: catalog metadata, grain and tests."""
    model_dfs = {name: warehouse.read(name) for name in names}
    counts = dict(count_rows(model_dfs).collect())
    rows = []
    for name, df in model_dfs.items():
        model = MODELS[name]
        entry = warehouse.spark.catalog.getTable(warehouse.qualified(name))
        materialization = "view" if entry.tableType == "VIEW" else "table"
        test_cols = {"not_null": model.not_null, "unique": [model.unique]}
        for position, field in enumerate(df.schema, start=1):
            tests = (
                ",".join(test for test in test_cols if field.name in test_cols[test])
                or None
            )
            column_info = name, field.name, position, field.dataType.simpleString()
            comments = entry.description, field.metadata.get("comment")
            in_grain = field.name in model.grain
            rows.append(
                (
                    *column_info,
                    materialization,
                    counts[name],
                    in_grain,
                    tests,
                    *comments,
                )
            )
    return create_local_df(warehouse.spark, rows, DATA_DICTIONARY_SCHEMA)
