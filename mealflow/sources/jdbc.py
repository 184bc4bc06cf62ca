"""Reading a table of a relational database into the cluster, in parallel.

The caller supplies the JDBC URL, the driver and the credentials (as options);
nothing is stored here. A numeric partition column splits the read into
``num_partitions`` range queries that executors run side by side; without
bounds, they are asked of the database once with a MIN/MAX query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealflow import schemas
from mealflow.sources.tables import conform


def partition_options(column: str, lower: int, upper: int, num_partitions: int) -> dict[str, str]:
    """Options that split a JDBC read into range queries on ``column``."""
    if upper < lower:
        raise ValueError("upper bound below lower bound")
    parts = max(1, min(num_partitions, upper - lower + 1))
    return {
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper + 1),
        "numPartitions": str(parts),
    }


def _reader(spark: SparkSession, url: str, options: dict | None):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", "10000")
    # Stored times have no zone; without this they would arrive as zoned ones.
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC; ``options`` carries ``user``, ``password``,
    ``driver`` and any other connection setting."""
    reader = _reader(spark, url, options).option("dbtable", table)
    if partition_column:
        if bounds is None:
            low, high = (
                _reader(spark, url, options)
                .option("query", f"SELECT MIN({partition_column}), MAX({partition_column}) FROM {table}")
                .load()
                .first()
            )
            bounds = (low, high) if low is not None else None
        if bounds is not None:
            for key, value in partition_options(partition_column, int(bounds[0]), int(bounds[1]), num_partitions).items():
                reader = reader.option(key, value)
    return reader.load()


def import_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    target_path: str,
    name: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    options: dict | None = None,
) -> DataFrame:
    """Copy ``table`` into a Parquet table at ``target_path`` and return it.

    With ``name`` (``students``, ``foods``, ...) the copy is conformed to that
    table's declared schema first.
    """
    df = read_jdbc_table(spark, url, table, partition_column, num_partitions, options=options)
    if name:
        df = conform(df, schemas.STORED[name], name)
    df.write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)
