"""Tests for the shared scratch directory, default session settings and concurrent jobs."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from pitchlake.runtime import (
    default_settings,
    materialize,
    run_jobs_concurrently,
    get_shared_dir,
    stores_its_result,
)


def create_mock_session(master, checkpoint_dir=None):
    mock_session = Mock()
    mock_session.conf.get.return_value = checkpoint_dir
    mock_session.sparkContext.getCheckpointDir.return_value = None
    mock_session.sparkContext.master = master
    return mock_session


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(create_mock_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_mock_session(master))


def test_shared_dir_falls_back_to_temp_dir_in_local_mode():
    assert Path(get_shared_dir(create_mock_session("local[2]"))).is_dir()


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_decorated_job_cleans_up_only_its_own_intermediate_tables(spark):
    intermediate_files = []

    @stores_its_result
    def duplicate_rows(df):
        intermediate_df = materialize(df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(df)

    input_df = materialize(spark.range(3))
    assert (duplicate_rows(input_df).count(), input_df.count()) == (6, 3)
    assert intermediate_files and not any(
        Path(file.removeprefix("file:")).exists() for file in intermediate_files
    )


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "77", unset_key: "77"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize("parallelism", [1, 4])
def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark, parallelism):
    assert run_jobs_concurrently(
        spark, [spark.range(size).count for size in (3, 1, 2)], parallelism
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_jobs_concurrently(spark, [spark.range(1).count, lambda: 1 / 0], parallelism)
