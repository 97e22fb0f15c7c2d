"""Session helpers: cluster sizing only where unset, and scratch folders."""

from __future__ import annotations

from batchkit import session


def test_cluster_defaults_leave_set_keys_alone():
    assert session.cluster_defaults(lambda key: False) == session.CLUSTER_CONF
    kept = session.cluster_defaults(lambda key: key == "spark.sql.shuffle.partitions")
    assert "spark.sql.shuffle.partitions" not in kept
    assert kept["spark.sql.files.maxPartitionBytes"] == "512m"


def test_local_sessions_keep_their_own_sizes(spark):
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_scratch_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    first, second = session.scratch_dir(spark, "x"), session.scratch_dir(spark, "x")
    assert first != second and first.startswith(root + "/")
