"""Shared fixtures for the Spark session and input directories."""

import itertools
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import DISABLE_COALESCING, get_sample_dir, write_tables
from tillwatch.session import build_session
from tillwatch.sources.files import Files


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use one with its own DST shifts.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def spread_out(settings: Callable[[dict], None]) -> None:
    """Apply `DISABLE_COALESCING` for the duration of the test."""
    settings(dict([DISABLE_COALESCING]))


@pytest.fixture
def all_plans(
    spark: SparkSession,
    settings: Callable[[dict], None],
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[..., str]:
    """Return a function that runs a job without auto-broadcast and returns all physical plans."""
    settings(
        {
            "spark.sql.maxMetadataStringLength": "9000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    plans = []

    def record_plan(df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    def spy_on(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(
            self: DataFrame | DataFrameWriter, *args: object, **kwargs: object
        ) -> object:
            record_plan(self if isinstance(self, DataFrame) else self._df)
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    def capture_plans(job: Callable[..., DataFrame], *args: object) -> str:
        plans.clear()
        record_plan(job(*args))
        return "\n".join(plans)

    spy_on(type(spark.range(0)), "checkpoint")
    spy_on(DataFrameWriter, "parquet")
    spy_on(DataFrameWriter, "save")
    return capture_plans


@pytest.fixture
def make_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a function that writes rows, keyed by table name, to a new input directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sample_name() -> str:
    """Return the sample dataset name for `any_dir`. Override in a module to use a larger one."""
    return "sf0.01"


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request: pytest.FixtureRequest, sample_name: str) -> str:
    """Parametrize a test over the sample, edge-case and empty input directories."""
    if request.param == "sample":
        return get_sample_dir(sample_name)
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def stop_at_publication(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that injects a failure into the n-th subsequent `Files.create` call.

    The error is raised before the file is created, or just after if `after` is true.
    """
    original_create = Files.create

    def inject_failure(n: int = 1, after: bool = False) -> None:
        call_counter = itertools.count(1)

        def failing_create(files: Files, path: str, text: str) -> None:
            should_fail = next(call_counter) == n
            if after or not should_fail:
                original_create(files, path, text)
            if should_fail:
                raise OSError("stopped by the test")

        monkeypatch.setattr(Files, "create", failing_create)

    return inject_failure
