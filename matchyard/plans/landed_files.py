"""Ingest a folder of JSON files, loading or reporting each file exactly once.

Each file is first registered in the `landed_files` audit table, either as the only accepted file
for its response id or with a rejection reason. Loads then write their usual per-response receipts,
so a run interrupted between the two steps is safe to retry.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchyard.operators.joins import lookup_join
from matchyard.plans.loading import LoadResult, load_all, get_response_receipts
from matchyard.plans.warehouse import Warehouse
from matchyard.runtime import spool
from matchyard.schemas import RAW_TABLES, STRING, LONG, fields
from matchyard.sinks.tables import AppendOnlyTable
from matchyard.sources.feeds import REJECTED
from matchyard.sources.landing import read_all_responses

log = logging.getLogger(__name__)

FILE_REGISTRY_SCHEMA = fields(path=STRING, response_id=LONG, refusal=STRING)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a landing folder, including empty and misnamed files."""
    return read_all_responses(spark, folder)


def register_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Add new files to the registry and return all `files` that are eligible for loading.

    A file is rejected as `bad_name`, or as `reused_id` if an earlier file has the same response id.
    Ties between files that arrive together go to the first path in sort order.
    """
    registry = _get_file_registry(warehouse)
    version = registry.version
    registered = registry.read()
    new_files = spool(
        files.select("path", "response_id").join(registered, "path", "left_anti")
    )
    accepted = registered.filter("refusal IS NULL")
    first_paths = (
        new_files.groupBy("response_id")
        .agg(F.min("path").alias("first_path"))
        .join(accepted, "response_id", "left_anti")
    )
    reason_expr = """CASE WHEN response_id IS NULL THEN 'bad_name'
                      WHEN NOT path <=> first_path THEN 'reused_id' END AS refusal"""
    validated = lookup_join(new_files, first_paths, ["response_id"]).selectExpr(
        "*", reason_expr
    )
    if registry.append(validated, after=version):
        appended = registry.read_appended(version, version + 1)
        if rejected_count := appended.filter("refusal IS NOT NULL").count():
            log.warning("%d files were refused; see %s", rejected_count, registry.name)
    return files.join(spool(get_rejected_files(warehouse)), "path", "left_anti")


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    table_names: Iterable[str] = tuple(RAW_TABLES),
) -> dict[str, LoadResult]:
    """Register `files` and load each raw table from the accepted files it has not processed."""
    return load_all(warehouse, register_files(warehouse, files), table_names)


def get_rejected_files(warehouse: Warehouse) -> DataFrame:
    """Return the files rejected before loading, with the reason in `refusal`."""
    return _get_file_registry(warehouse).read().filter("refusal IS NOT NULL")


def build_file_report(warehouse: Warehouse) -> DataFrame:
    """Return load outcomes per file and table; `table_name` is null if no table processed the file.

    `reason` is the rejection category. For `bad_field`, `detail` identifies the record and field.
    """
    accepted = _get_file_registry(warehouse).read().filter("refusal IS NULL")
    outcomes = accepted.join(
        get_response_receipts(warehouse).drop("body"), "response_id", "left"
    )
    return outcomes.unionByName(
        get_rejected_files(warehouse), allowMissingColumns=True
    ).selectExpr(
        "path",
        "response_id",
        "table_name",
        f"IF(refusal IS NULL, outcome, '{REJECTED}') AS outcome",
        "coalesce(refusal, IF(reason LIKE 'record %', 'bad_field', reason)) AS reason",
        "coalesce(rows_loaded, 0) AS rows_loaded",
        "IF(reason LIKE 'record %', reason, NULL) AS detail",
    )


def _get_file_registry(warehouse: Warehouse) -> AppendOnlyTable:
    return warehouse.audit("landed_files", FILE_REGISTRY_SCHEMA)
