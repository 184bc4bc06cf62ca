"""Scans of the Parquet tables, conformed to the declared schemas.

A table is a Parquet file or a folder of Parquet files. Folders written by this
library hold one sub-folder per write (``batch=<name>``), so a retried write
replaces its own sub-folder and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealflow import schemas

# Integral types that may be widened to the declared type without loss.
_WIDENS_TO = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
}


class SchemaMismatch(ValueError):
    """A table or batch whose columns do not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _check(actual: T.StructType, expected: T.StructType, what: str, strict: bool) -> list:
    by_name = {f.name: f.dataType for f in actual.fields}
    columns, problems = [], []
    for field in expected.fields:
        found = by_name.get(field.name)
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found == field.dataType:
            columns.append(F.col(field.name))
        elif not strict and found in _WIDENS_TO.get(field.dataType, ()):
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            problems.append(
                f"column {field.name} is {found.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return columns


def conform(df: DataFrame, expected: T.StructType, what: str = "table", strict: bool = False) -> DataFrame:
    """Select the declared columns in declared order, checking their types.

    With ``strict=False`` narrower integers are widened; any other difference,
    or a missing column, raises :class:`SchemaMismatch`. Extra columns are
    dropped so that reports keep a stable schema.
    """
    return df.select(*_check(df.schema, expected, what, strict))


def _reader(spark: SparkSession, path: str):
    # Folders written by this library nest one level per write; file listing
    # recursion keeps the layout invisible to readers.
    reader = spark.read
    if not path.endswith(".parquet"):
        reader = reader.option("recursiveFileLookup", "true")
    return reader


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan stored table ``name`` (``students``, ``foods``, ...) at ``path``."""
    return conform(_reader(spark, path).parquet(path), schemas.STORED[name], name)


def read_batch(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan incoming batch ``name`` at ``path``, refusing one that does not conform.

    The batch must carry every declared column with exactly its declared type.
    """
    return conform(_reader(spark, path).parquet(path), schemas.INCOMING[name], name, strict=True)


def _is_folder(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return not files.exists(location) or files.getFileStatus(location).isDirectory()


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table or batch ``name`` as a stream of newly arriving Parquet files.

    ``path`` is either a folder that receives new files, whatever its name, or
    one Parquet file.
    """
    schema = schemas.ALL[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_folder(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder or ".")
    return reader.parquet(path)
