"""Read a landing folder of JSON files, each containing one response body."""

from __future__ import annotations

from datetime import datetime
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from matchyard.functions.times import add_microseconds, timestamp_ntz_literal
from matchyard.runtime import checkpoint, create_local_df, spool
from matchyard.schemas import STRING, fields
from matchyard.sinks.folders import Folder
from matchyard.sources.files import content, list_files, open_folder
from matchyard.sources.records import OK, parse_records

# Entity and response id, then status and fetch time: `matches-12-200-20251201T061500.25Z.json`.
_FILE_NAME_PATTERN = (
    r"(?:^|/)([^/-]*)-(-?\d+)(?:-(\d+)-(\d{8}T\d{6}(?:\.\d{1,6})?)Z)?\.json\z"
)
_ENTITY, _ID, _STATUS, _FETCHED = 1, 2, 3, 4

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_TOURNAMENT_SUMMARY_SCHEMA = fields(
    name=STRING, slug=STRING, teams=ArrayType(fields(id=STRING))
)


def file_name() -> Column:
    """Return a column expression that builds each response's landing file name."""
    entity = F.regexp_replace("entity", "[^A-Za-z0-9]", "~")
    timestamp = F.translate(F.col("fetched_at").cast("string"), " -:", "T")
    return F.format_string(
        "%s-%d-%d-%sZ.json", entity, "response_id", "http_status", timestamp
    )


def read_landed_responses(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read each non-empty file under `folder` as a response, with its relative `path`.

    Pass `spark.read`, or a stream reader to watch the folder. `response_id` is null if the name
    does not match the `file_name` format. If the name ends after the id, the status defaults to
    200 and the fetch time to the file's modification time, which changes when the file is copied.
    As usual in Spark, files starting with `_` or `.` are treated as in progress and skipped.
    """
    files_df = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return _as_responses(
        files_df.select(
            _relative_path(files_df.sparkSession, folder, "_metadata.file_path"),
            _changed_at(F.unix_micros("modificationTime")),
            F.col("content").cast("string").alias("body"),
        )
    )


def read_empty_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_landed_responses`, but for empty files, which Spark lists but never scans."""
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    listing_df = create_local_df(
        spark, [(uri,) for uri in files_df.inputFiles()], "uri string"
    )
    scanned_df = files_df.select(_relative_path(spark, folder, "_metadata.file_path"))
    empty_files_df = listing_df.select(_relative_path(spark, folder, "uri")).join(
        scanned_df, "path", "left_anti"
    )
    null_changed_at = "CAST(NULL AS timestamp_ntz) AS changed_at"
    return spool(
        _as_responses(empty_files_df.selectExpr("path", null_changed_at, "'' AS body"))
    )


def read_all_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read both empty and non-empty files as responses, scaling to any number of files.

    The folder is listed once. Files are opened only by jobs that use `body`, after filtering. If
    Arrow cannot access the folder, fall back to Spark's reader, which lists on the driver.
    """
    fs = open_folder(Folder(spark, folder))
    if fs is None:
        return read_landed_responses(spark.read, folder).unionByName(
            read_empty_responses(spark, folder)
        )
    listing_df = list_files(spark, fs).select(
        "path", _changed_at(F.col("changed_micros")), "name"
    )
    metadata_df = spool(_as_responses(listing_df, keep="name"))
    return metadata_df.withColumn("body", content(fs, "name").cast("string")).drop(
        "name"
    )


def _changed_at(epoch_micros: Column) -> Column:
    return add_microseconds(
        timestamp_ntz_literal(datetime(1970, 1, 1)), epoch_micros
    ).alias("changed_at")


def _relative_path(spark: SparkSession, folder: str, uri_col: str) -> Column:
    """Return the file path relative to `folder`, which is stable if the folder is moved."""
    depth = len(PurePosixPath(urlsplit(Folder(spark, folder).uri).path).parts) - 1
    return F.regexp_replace(
        uri_col, f"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    ).alias("path")


def _as_responses(files_df: DataFrame, keep: str = "body") -> DataFrame:
    def extract_group(group: int) -> Column:
        return F.regexp_extract("path", _FILE_NAME_PATTERN, group)

    is_short_name = extract_group(_STATUS) == ""
    iso_timestamp = F.regexp_replace(
        extract_group(_FETCHED), r"^(....)(..)(..T..)(..)", "$1-$2-$3:$4:"
    )
    fetched_at = iso_timestamp.try_cast("timestamp_ntz")
    status = extract_group(_STATUS).try_cast("int")
    is_valid = is_short_name | (fetched_at.isNotNull() & status.isNotNull())
    return files_df.select(
        "path",
        F.when(is_valid, _parse_response_id("path")).alias("response_id"),
        extract_group(_ENTITY).alias("entity"),
        F.coalesce(fetched_at, "changed_at").alias("fetched_at"),
        F.coalesce(status, F.lit(200)).alias("http_status"),
        keep,
    )


def _parse_response_id(path_col: str) -> Column:
    return (
        F.regexp_extract(path_col, _FILE_NAME_PATTERN, _ID)
        .try_cast("bigint")
        .alias("response_id")
    )


def read_landed_files(
    spark: SparkSession, folder: str, record_schema: StructType
) -> DataFrame:
    """Read each non-empty file under `folder` as a single row, including multiline files.

    Columns: `source_file`, `response_id` (null if absent from the path), `verdict`, and, for an
    array of objects, `records` structured like `record_schema` with string leaf fields.
    """
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("body")
    )
    return parse_records(files_df, F.col("body"), record_schema).select(
        "source_file", _parse_response_id("source_file"), "verdict", "records"
    )


def scan_landed_tournaments(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return tournament summaries from `folder`, and the files that are not arrays of objects.

    Each summary includes the source response id and its position in that response. The files are
    read once for both results.
    """
    files_df = checkpoint(read_landed_files(spark, folder, _TOURNAMENT_SUMMARY_SCHEMA))
    invalid_df = files_df.filter(F.col("verdict") != OK).drop("records")
    tournaments_df = files_df.select(
        "response_id", F.posexplode("records").alias("position", "record")
    )
    summary_df = tournaments_df.select(
        "response_id",
        "position",
        F.col("record.name").alias("tournament_name"),
        F.col("record.slug").alias("tournament_slug"),
        F.coalesce(F.array_size("record.teams"), F.lit(0)).alias("team_entries"),
    )
    return summary_df, invalid_df
