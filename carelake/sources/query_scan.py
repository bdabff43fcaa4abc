"""Selection queries over file tables, read back as key-range partitions.

The file-table counterpart of ``jdbc.jdbc_query_scan``: the SELECT runs inside Spark's SQL
engine over named views of the source tables (its filter and projection reach the Parquet
scan), and the result is laid out in ranges of a key, sampled by Spark, so each range holds
about the same number of rows whatever the key's spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_scan(
    spark: SparkSession,
    views: dict[str, DataFrame],
    query: str,
    partition_column: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``query`` over ``views`` and return its rows in ``partition_column`` ranges."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(query)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return result.repartitionByRange(n, partition_column)
