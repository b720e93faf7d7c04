"""Append landed responses and flat batches to the raw tables.

A load commits its rows together with a receipt for every response it processed. Receipts record
rejection reasons and let the next load identify new responses. This makes loads idempotent: they
can be rerun or restarted at any point without losing or duplicating rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from matchyard.operators.conform import conform_valid_batches, find_invalid_batches
from matchyard.operators.reshape import union_with_source, union_all
from matchyard.plans.warehouse import Warehouse
from matchyard.runtime import (
    checkpoint,
    run_concurrently,
    create_local_df,
    spool,
    repartition_small_scan,
)
from matchyard.schemas import RAW_TABLES, STRING, LONG, fields
from matchyard.sinks.tables import AppendOnlyTable
from matchyard.sources import feeds

log = logging.getLogger(__name__)

RECEIPTS_SCHEMA = fields(
    response_id=LONG, outcome=STRING, rows_loaded=LONG, reason=STRING, body=STRING
)
QUARANTINE_SCHEMA = fields(response_id=LONG, entity=STRING, verdict=STRING, body=STRING)

_ID = "response_id"

# Receipt outcome for a flat-record delivery. The receipt has no id; its body is the delivery name.
_DELIVERED = "delivered"


@dataclass(frozen=True)
class LoadResult:
    """Result of one load: counts of appended rows and of rejected responses or batches."""

    table: AppendOnlyTable
    rows: int = 0
    rejected: int = 0
    version: int = 0

    def appended(self) -> DataFrame:
        """Read back the rows appended by this load."""
        start_version = self.version - 1 if self.rows else self.version
        return self.table.read_appended(start_version, self.version)


def _id_range_filter(df: DataFrame) -> Column | None:
    min_id, max_id = df.agg(F.min(_ID), F.max(_ID)).first()
    return None if min_id is None else F.col(_ID).between(min_id, max_id)


def _unseen_id_range_filter(
    responses: DataFrame, processed: DataFrame | None
) -> Column | None:
    """Return an id range predicate covering all unprocessed responses, or None if there are none.

    Only ids are compared. Ids increase as responses land, so the predicate prunes old files from
    both the body and receipt scans, and usually leaves no receipts to join the bodies against.
    """
    id_filter = _id_range_filter(responses)
    if id_filter is None or processed is None:
        return id_filter
    return _id_range_filter(
        responses.join(processed.filter(id_filter), _ID, "left_anti")
    )


def _exclude_seen(
    responses: DataFrame, processed: DataFrame | None, id_filter: Column
) -> DataFrame:
    """Drop processed responses. Skips the anti join, and its shuffle, if none are in range."""
    if processed is None or processed.filter(id_filter).isEmpty():
        return responses
    return responses.join(processed.filter(id_filter), _ID, "left_anti")


def load_responses(
    warehouse: Warehouse, table_name: str, responses: DataFrame
) -> LoadResult:
    """Append records from the unprocessed `responses` that belong to the table's feed."""
    feed = feeds.get_feed(table_name)
    table = warehouse.raw(table_name)
    version = table.version
    processed = table.read_receipts(RECEIPTS_SCHEMA) if version else None
    responses = feeds.filter_feed_responses(responses, feed)
    id_filter = _unseen_id_range_filter(responses, processed)
    if id_filter is None:
        log.info("%s: no new responses", table_name)
        return LoadResult(table)

    new = _exclude_seen(
        repartition_small_scan(responses.filter(id_filter), _ID), processed, id_filter
    )
    decoded = checkpoint(feeds.decode(new, feed))
    metrics = Observation()
    receipts = feeds.compute_outcomes(decoded, feed).observe(
        metrics, F.count("reason").alias("rejected")
    )
    row_count = table.append(feeds.flatten(decoded, feed), receipts, after=version)
    return _log_load_result(
        LoadResult(table, row_count, metrics.get["rejected"], version + 1), "responses"
    )


def quarantine(warehouse: Warehouse, rejected: DataFrame) -> int:
    """Append responses, with `verdict` and body, to the `quarantine` audit table if not present."""
    table = warehouse.audit("quarantine", QUARANTINE_SCHEMA)
    version = table.version
    new = rejected.join(table.read(), _ID, "left_anti") if version else rejected
    if count := table.append(new, after=version):
        log.warning("%d responses were put in %s", count, table.name)
    return count


def load_all(
    warehouse: Warehouse,
    responses: DataFrame,
    table_names: Iterable[str] = tuple(RAW_TABLES),
) -> dict[str, LoadResult]:
    """Load the raw tables independently and quarantine responses for unsupported entities.

    Unknown table names raise before any load starts. Unlisted tables are left unchanged and can
    catch up later. If one load fails, the others still commit; failures are raised after all loads
    have finished.
    """
    names = [feeds.get_feed(name).table.name for name in table_names]
    loads = {
        name: partial(load_responses, warehouse, name, responses) for name in names
    }
    unrouted = feeds.filter_unsupported_responses(responses).withColumn(
        "verdict", F.lit("unsupported_entity")
    )
    jobs = {**loads, "quarantine": partial(quarantine, warehouse, unrouted)}
    results = run_concurrently(warehouse.spark, jobs)
    return {name: results[name] for name in loads}


def get_response_receipts(warehouse: Warehouse) -> DataFrame:
    """Return load outcomes per response and table. Unrouted responses have a null `table_name`."""
    receipts = {
        name: warehouse.raw(name).read_receipts(RECEIPTS_SCHEMA) for name in RAW_TABLES
    }
    quarantined = warehouse.audit("quarantine", QUARANTINE_SCHEMA).read()
    unrouted = quarantined.selectExpr(
        _ID,
        f"'{feeds.REJECTED}' AS outcome",
        "0L AS rows_loaded",
        "verdict AS reason",
        "body",
    )
    return union_all(
        [union_with_source(receipts).filter(F.col("outcome") != _DELIVERED), unrouted]
    )


def get_rejected_responses(warehouse: Warehouse) -> DataFrame:
    """Return all rejected responses with their target table, rejection reason and body."""
    rejected = get_response_receipts(warehouse).filter(
        F.col("outcome") == feeds.REJECTED
    )
    return rejected.select("response_id", "table_name", "reason", "body")


def load_flat_batches(
    warehouse: Warehouse,
    table_name: str,
    batches: DataFrame,
    batch_col: str = "batch_id",
    delivery: str | None = None,
) -> LoadResult:
    """Append flat text records, accepting or rejecting each batch as a whole.

    Rejected batches go to the `rejected_batches` audit table with an offending column and value.
    Batch ids need not be unique across calls, so idempotency requires a `delivery` name, such as
    the file name: a table loads each delivery once. Without a name, every successful call appends.
    A failed call appends nothing.
    """
    table = warehouse.raw(table_name)
    version, receipt = table.version, None
    if delivery is not None:
        processed = table.read_receipts(RECEIPTS_SCHEMA).filter(
            f"{_ID} IS NULL AND outcome = '{_DELIVERED}'"
        )
        if not processed.filter(F.col("body") == delivery).isEmpty():
            log.info("%s: %s is already loaded", table_name, delivery)
            return LoadResult(table)
        receipt = create_local_df(
            warehouse.spark, [(None, _DELIVERED, None, None, delivery)], RECEIPTS_SCHEMA
        )

    invalid = spool(find_invalid_batches(batches, table.schema, batch_col))
    report = union_with_source(
        {table_name: invalid.withColumnRenamed(batch_col, "batch_id")}
    )
    rejected_count = warehouse.audit(
        "rejected_batches", report.schema.toNullable()
    ).append(report)
    accepted = conform_valid_batches(batches, table.schema, batch_col, invalid)
    row_count = table.append(accepted, receipt, after=version)
    return _log_load_result(
        LoadResult(table, row_count, rejected_count, version + 1), "batches"
    )


def _log_load_result(result: LoadResult, unit: str) -> LoadResult:
    level = logging.WARNING if result.rejected else logging.INFO
    message = "%s: %d rows loaded, %d %s rejected"
    log.log(level, message, result.table.name, result.rows, result.rejected, unit)
    return result
