"""Tests for session configuration and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tillhouse import session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get(session.CHECKPOINT_DIR_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialized_df = session.materialize(spark.range(5))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5
    assert Path(session.new_run_dir(spark)).parent == shared_dir


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_SETTING):
        session.get_shared_dir(mock_spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_skips_small_data_tuning(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value, mock_spark.sparkContext.master = None, master
    session.configure_session(mock_spark)
    assert {call.args[0] for call in mock_spark.conf.set.mock_calls} == {
        *session.TUNING_SETTINGS,
        *session.REQUIRED_SETTINGS,
    }


def test_configure_session_forces_utc_and_preserves_tuning_overrides(spark):
    new_session = spark.newSession()
    tuning_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    new_session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    new_session.conf.set(tuning_key, "9")
    session.configure_session(new_session)
    assert (
        new_session.conf.get("spark.sql.session.timeZone"),
        new_session.conf.get(tuning_key),
    ) == ("UTC", "9")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, [spark.range(size).count for size in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
