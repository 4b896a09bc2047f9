"""Cluster sizing and the scratch folders jobs write to."""

from marketspark.session import cluster_conf, scratch_root


def test_cluster_conf_scales_with_input_and_cores():
    big = cluster_conf(100 * 10**12, executor_cores=8, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == -(-100 * 10**12 // (1 << 30))
    small = cluster_conf(50 << 20, executor_cores=8, executors=2)
    assert int(small["spark.sql.shuffle.partitions"]) == 48
    assert small["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 << 20)


def test_scratch_roots_are_fresh_and_under_the_checkpoint_dir(spark):
    a, b = scratch_root(spark, "x"), scratch_root(spark, "x")
    assert a != b
    assert a.startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))
