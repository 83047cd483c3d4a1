"""Session helpers: the shared folder and cluster sizing."""

from retailstar.session import cluster_conf, scratch_path, shared_folder


def test_cluster_conf_sizes_partitions_from_input():
    small = cluster_conf(input_bytes=1 << 30, cores=100)
    large = cluster_conf(input_bytes=100 << 40, cores=4000)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_scratch_paths_are_fresh_and_under_the_shared_folder(spark):
    root = shared_folder(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
