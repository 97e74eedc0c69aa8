"""Helpers for marker files and directory listings, using Spark's Hadoop FileSystem client."""

import json
import secrets
from itertools import combinations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def any_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the path of an arbitrary entry, or None if the directory is empty or missing."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatus(hadoop_path)
    return entries[0].getPath().toString() if len(entries) else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry name in a directory matches a glob pattern."""
    fs, hadoop_path = resolve(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return (
        fs.isDirectory(hadoop_path) and len(fs.listStatus(hadoop_path, glob_filter)) > 0
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file metadata under `path` to detect changes, without collecting the listing."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)")
    return str(files_df.agg(F.sum(file_hash)).first()[0])


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write a small JSON file, overwriting any existing file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    """Read a small JSON file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def require_no_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths overlap, since overwriting the target could corrupt the source."""
    shorter, longer = sorted(
        (qualify_path(spark, path) + "/" for path in (source, target)), key=len
    )
    if longer.startswith(shorter):
        raise ValueError(f"the target {target} overlaps the source {source}")


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any two paths overlap. Pass source paths before target paths."""
    for source, target in combinations(paths, 2):
        require_no_overlap(spark, source, target)


def isolated_attempt_options() -> dict[str, str]:
    """Return writer options that make an append commit only its own files.

    Hadoop commits all completed task output under a job's attempt ID, including output left by a
    killed job. A random attempt ID keeps those rows from being committed as duplicates.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}
