"""Test that the task count scales with input size for streams that retain every payment."""

from spendlens.streaming import runner


def test_scales_scan_partitions_and_restores_config(spark):
    original_conf = spark.conf.getAll
    with runner.tasks_for(spark, 1_000 * runner.ROWS_PER_SCAN_TASK):
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "1000"
    assert spark.conf.getAll == original_conf
