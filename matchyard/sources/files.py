"""List and read large numbers of small files on the executors using Arrow file systems.

Spark's file readers hold the whole listing on the driver, rescan it for every job, and assign
only a few files to each task. Here the listing is a DataFrame, and files are opened only by jobs
that use their content.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchyard.operators.reshape import union_all
from matchyard.runtime import create_local_df, spool
from matchyard.sinks.folders import Folder

_ENTRY_SCHEMA = "name string, path string, is_folder boolean, changed_micros bigint"
_ENTRIES_PER_BATCH = 10_000

# Characters that Spark escapes in file paths. Matching them gives both readers identical paths.
_ESCAPE_PATTERN = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


def open_folder(folder: Folder) -> FileSystem | None:
    """Return a file system rooted at `folder`, or None if Arrow cannot access it as a directory."""
    try:
        fs, root = FileSystem.from_uri(quote(folder.uri, safe=":/@"))
        is_directory = fs.get_file_info(root).type == FileType.Directory
    except (OSError, ImportError, ValueError, pa.ArrowException):
        return None
    return SubTreeFileSystem(root, fs) if is_directory else None


def list_files(spark: SparkSession, fs: FileSystem) -> DataFrame:
    """Recursively list files with their root-relative `name`, escaped `path` and `changed_micros`.

    Hidden and in-progress files are skipped. One job lists each directory level, and the result
    is repartitioned evenly regardless of the directory layout.
    """

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            {
                "name": entry.path,
                "path": _escape_path(entry.path),
                "is_folder": entry.type == FileType.Directory,
                # Truncate to milliseconds to match Spark's file modification times.
                "changed_micros": (entry.mtime_ns or 0) // 1_000_000 * 1_000,
            }
            for batch in batches
            for name in batch["name"].to_pylist()
            for entry in fs.get_file_info(FileSelector(name))
            if entry.type in (FileType.File, FileType.Directory)
            and _is_ready(entry.base_name)
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk))

    parallelism = spark.sparkContext.defaultParallelism
    level_dfs = []
    folders_df = create_local_df(spark, [("",)], "name string")
    while count := folders_df.count():
        level_dfs.append(
            spool(
                folders_df.repartition(min(count, parallelism)).mapInArrow(
                    list_entries, _ENTRY_SCHEMA
                )
            )
        )
        folders_df = level_dfs[-1].filter("is_folder").select("name")
    return (
        union_all(level_dfs)
        .filter("NOT is_folder")
        .drop("is_folder")
        .repartition(parallelism, "name")
    )


def content(fs: FileSystem, name_col: str) -> Column:
    """Return the bytes of the file named in `name_col`. Filtered-out rows do not open a file."""

    def read(file_name: str) -> bytes:
        with fs.open_input_stream(file_name, compression=None) as file:
            return file.read()

    # Disable Arrow batching so a task holds 100 files in memory at a time instead of 10,000.
    return F.udf(read, "binary", useArrow=False)(name_col)


def _is_ready(name: str) -> bool:
    is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
    return not (is_hidden or name.endswith("._COPYING_"))


def _escape_path(path: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: quote(match[0]), path)
