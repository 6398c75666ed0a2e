"""Spark session configuration and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.files import Files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Performance settings that the plans rely on at scale. None of them affects results.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even when the join is followed by an aggregation on the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows sharing a key compress far better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Listing a few years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Keep streaming state off-heap, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_DEFAULTS = {
    # Disable the Spark UI because query plans expose user-supplied names and ids.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_parent: ContextVar[str | None] = ContextVar("scratch_parent", default=None)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_DEFAULTS, **(conf or {})}).getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> None:
    """Apply `RUNTIME_DEFAULTS` and `extra_defaults` without overriding keys already set."""
    for key, value in {**RUNTIME_DEFAULTS, **(extra_defaults or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (
        f"{_scratch_parent.get() or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Create this thread's scratch paths under a temporary directory that is deleted on exit."""
    shared_dir = get_shared_dir(spark)
    with Files(spark, shared_dir).temporary_folder(shared_dir) as temp_dir:
        token = _scratch_parent.set(temp_dir)
        try:
            yield
        finally:
            _scratch_parent.reset(token)


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so that straggler tasks do not leave the cluster idle.

    If a step fails, its exception is raised after all steps have finished.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(step)) for step in steps
        ]
    return [future.result() for future in futures]


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, so that downstream plans get accurate size statistics.

    A `checkpoint` inherits size estimates, which every join multiplies. They can blow up in a
    loop, and cause Spark to shuffle a fact table instead of broadcasting the small side of a join.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
