from pyspark.sql.functions import count, lit, nullif, spark_partition_id

from featurelab.frames import aggregate, settings
from featurelab.llm.skew import salted_join, range_totals, with_prefix_sum

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_skewed_df(spark):
    return spark.range(20_000).selectExpr(
        "id", "if(id % 4 = 0, id, -1) AS key", "xxhash64(id) AS random_key"
    )


def count_rows_per_partition(df, column):
    return [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(count(nullif(column, lit(-9))))
        .collect()
    ]


def test_salted_join_preserves_rows_and_spreads_hot_key(spark):
    skewed_df = make_skewed_df(spark)
    with settings(spark, FIXED_PARTITIONS):
        joined_df = salted_join(
            skewed_df,
            aggregate(skewed_df, ["key"], n="count(*)"),
            "key",
            count="n",
            spread="id",
        )
        sizes = count_rows_per_partition(joined_df, "n")
    assert sum(sizes) == 20_000 and max(sizes) < 5000


def test_prefix_sum_spreads_hot_key_across_partitions(spark):
    skewed_df = make_skewed_df(spark)
    with settings(spark, FIXED_PARTITIONS):
        sizes = count_rows_per_partition(
            with_prefix_sum(
                skewed_df, range_totals(skewed_df, "key", "id"), "key", "id"
            ),
            "sum_before",
        )
    assert sum(sizes) == 20_000 and max(sizes) < 5000
