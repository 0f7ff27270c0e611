"""Test that task count scales with input size while rows per task stay bounded."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from tillwatch.operators.features import with_features
from tillwatch.sizing import small_tasks


@pytest.mark.parametrize("product", ["id % 5000", "if(id % 10 = 0, -1, id % 5000)"])
def test_window_task_size_is_bounded_with_few_shuffle_partitions(spark, product):
    sales_df = spark.range(2_400_000).selectExpr(
        f"{product} AS product_id",
        "'North' AS store_location",
        "1.5D AS transaction_amount",
        "'Damaged' AS return_reason",
        "timestamp_seconds(id * 5) AS timestamp",
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            with_features(sales_df).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 2_400_000 and max(partition_sizes) < 350_000


def test_small_tasks_keeps_smaller_size_limits_and_restores_config_on_error(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8MB")
    config_keys = (
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
        "shuffle.partitions",
    )
    original_values = [session.conf.get(f"spark.sql.{key}") for key in config_keys]
    with pytest.raises(OSError), small_tasks(session, 9):
        assert [session.conf.get(f"spark.sql.{key}") for key in config_keys] == [
            str(32 * 2**20),
            "8MB",
            "9",
        ]
        raise OSError("the machine went away")
    assert [
        session.conf.get(f"spark.sql.{key}") for key in config_keys
    ] == original_values
