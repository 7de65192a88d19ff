"""Read source tables from a relational database over JDBC, for operators who store them there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.schemas import Source

URL_ENV_VAR = "AIRTALLY_JDBC_URL"


def read_source_table(
    spark: SparkSession, url: str, source: Source, connections: int = 16
) -> DataFrame:
    """Read a full source table, partitioned by primary key range, and cast it to the declared schema.

    ``connections`` is the number of partitions, and therefore the maximum number of concurrent queries.
    The database's JDBC driver jar must be on Spark's classpath.
    """
    bounds_query = f"(SELECT min({source.key}) AS lowest, max({source.key}) AS highest FROM {source.table}) r"
    lower_bound, upper_bound = spark.read.jdbc(url, bounds_query).first()
    df = spark.read.jdbc(
        url,
        source.table,
        column=source.key,
        lowerBound=lower_bound or 0,
        upperBound=upper_bound or 0,
        numPartitions=connections,
        properties={"fetchsize": "10000"},
    )
    return df.selectExpr(
        *[
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in source.schema
        ]
    )
