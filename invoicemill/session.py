"""SparkSession setup and helpers for configuration, checkpointing, caching and concurrency."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from invoicemill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_owner", default=None)


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI. These settings do not affect job results."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Unlike the legacy INT96, this type has statistics, so date filters skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Let Spark clean up unreferenced checkpoints while an iterative job runs.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column costs several calls into the JVM.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply only the `settings` that are not already set on the session."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    return with_settings(spark, {name: settings[name] for name in unset})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Local sessions fall back to a temporary directory. Clusters must configure one explicitly.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="invoicemill-")
        spark.conf.set(SHARED_FOLDER_SETTING, shared_dir)
    return shared_dir.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark)}/invoicemill/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which unlike `checkpoint` gives the planner an accurate size.

    Use this for the small side of a join. If it is under the broadcast threshold, Spark broadcasts
    it without first shuffling the large side; otherwise both sides are shuffled. The table is
    deleted when the innermost `scratch_scope` exits, or kept indefinitely if there is none.
    """
    return _materialize_at(_scratch_path(rows.sparkSession), rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created in the block in a dedicated directory, and delete it on exit.

    DataFrames that read these tables must be written or collected before the block exits.
    """
    scope_dir = new_work_path(spark, "scope")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs, path = files.resolve(spark, scope_dir)
        fs.delete(path, True)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `build` to a scratch table and delete its intermediate scratch tables."""
    path = _scratch_path(spark)
    with scratch_scope(spark):
        return _materialize_at(path, build())


def _scratch_path(spark: SparkSession) -> str:
    scope_dir = _scratch_scope.get()
    return (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_work_path(spark, "scratch")
    )


def _materialize_at(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, wanted: bool = True) -> Iterator[DataFrame]:
    """Persist `rows` to memory and disk for the duration of the block if `wanted` is true.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    if not wanted:
        yield rows
        return
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently to use cores left idle by straggler tasks.

    Waits for all jobs before returning or raising, so no writes continue in the background.
    """
    scope_dir = _scratch_scope.get()

    def run_job(job: Callable[[], object]) -> object:
        _scratch_scope.set(scope_dir)
        # Spark resolves some settings and data sources from the calling thread's active session.
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return job()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), job) for job in jobs
        ]
    return [future.result() for future in futures]
