"""Test that scratch storage follows the cluster configuration and shuffle partitions scale with input size."""

from types import SimpleNamespace

import pytest

from skyledger.session import configure_shuffle_partitions
from skyledger.workspace import (
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    side_by_side,
)


def make_stub_session(master, conf):
    """Create a stub SparkSession, since the real session's master can't be changed."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_use_configured_checkpoint_dir():
    session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://cluster/scratch/"}
    )
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert (
        first_path.startswith("hdfs://cluster/scratch/job-")
        and first_path != second_path
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))


def test_materialize_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_concurrent_steps_preserve_order_and_propagate_errors(spark):
    assert side_by_side(spark, lambda size: spark.range(size).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda x: 1 / x, [1, 0])


@pytest.mark.parametrize("named, partitions", [(None, 16_384), ("12", 12)])
def test_shuffle_partitions_scale_with_input_unless_explicitly_set(
    spark, named, partitions
):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.unset(conf_key)
    if named:
        session.conf.set(conf_key, named)
    configure_shuffle_partitions(session, 2**40)
    assert int(session.conf.get(conf_key)) == partitions
