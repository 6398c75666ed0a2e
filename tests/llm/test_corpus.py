"""Test cleanup of intermediate results in the shared directory and of disk caches."""

from pathlib import Path

import pytest

from tests.support import collect_rows
from tillwatch.llm.corpus import cached_on_disk, materialize, materialize_with_cleanup
from tillwatch.session import get_shared_dir
from tillwatch.sources.files import Files


def list_staged_files(spark) -> set[str]:
    return set(Files(spark, get_shared_dir(spark)).names(get_shared_dir(spark)))


def test_nested_cleanup_retains_only_outermost_result(spark):
    input_df = materialize(spark.range(3))
    files_before = list_staged_files(spark)

    def inner_step():
        return materialize(input_df.selectExpr("id + 1 AS id")).filter("id > 1")

    result = materialize_with_cleanup(
        spark,
        lambda: materialize_with_cleanup(spark, inner_step).union(
            materialize(input_df)
        ),
    )
    assert collect_rows(result) == [(0,), (1,), (2,), (2,), (3,)]
    assert len(
        list_staged_files(spark) - files_before
    ) == 1 and files_before <= list_staged_files(spark)


def test_cleans_up_staged_files_on_failure(spark):
    files_before = list_staged_files(spark)

    def failing_step():
        materialize(spark.range(3))
        raise LookupError

    with pytest.raises(LookupError):
        materialize_with_cleanup(spark, failing_step)
    assert list_staged_files(spark) == files_before
    assert (
        materialize(spark.range(3)).count() == 3
        and len(list_staged_files(spark) - files_before) == 1
    )


def test_disk_cache_removes_shuffle_files_on_exit(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_block_files() -> set[str]:
        return {
            file.name
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/*")
        }

    blocks_before = list_block_files()
    with cached_on_disk(
        spark.range(9).selectExpr("id % 3 AS key").distinct()
    ) as keys_df:
        result = materialize(keys_df)
        assert {
            name.partition("_")[0] for name in list_block_files() - blocks_before
        } == {"rdd", "shuffle"}
    assert list_block_files() <= blocks_before
    assert collect_rows(result) == [(0,), (1,), (2,)]
