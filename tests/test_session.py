"""Tests for concurrent step execution and temporary scratch directory cleanup."""

from pathlib import Path
from threading import Barrier

import pytest

from tillwatch.session import (
    new_scratch_path,
    run_concurrently,
    stage_table,
    temporary_scratch,
)
from tillwatch.sources.files import Files


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def count_rows(n: int) -> int:
        barrier.wait()
        return spark.range(n).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2)) == [
        5,
        2,
    ]


def test_error_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_temporary_scratch_deletes_only_data_staged_in_its_scope(spark):
    outer_df = stage_table(spark.range(2))
    with temporary_scratch(spark):
        [scratch_file] = run_concurrently(
            spark, lambda: stage_table(outer_df).inputFiles()[0]
        )
        assert Files(spark, scratch_file).exists(scratch_file)
    assert not Files(spark, scratch_file).exists(scratch_file) and outer_df.count() == 2
    assert Path(new_scratch_path(spark, "later")).parent.exists()
