"""Spreadsheet-compatible CSV files: UTF-8 with a byte order mark, a header and doubled quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from forumflow.functions.csv import BYTE_ORDER_MARK

# By default Spark trims values, escapes quotes with a backslash and rewrites line endings.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, folder: str, columns: Sequence[str], partition_by: Sequence[str]
) -> None:
    """Write the given columns as CSV files, partitioned by ``partition_by``.

    Row order is preserved if ``df`` is sorted within partitions with ``partition_by`` first.
    """
    df_with_bom = df.select(*partition_by, *columns).withColumnRenamed(
        columns[0], BYTE_ORDER_MARK + columns[0]
    )
    df_with_bom.write.partitionBy(*partition_by).options(**_CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read the output of ``write_csv`` as string columns, with '' for empty fields."""
    return csv_reader(spark, [*columns, *partition_by]).csv(folder).fillna("")


def csv_reader(spark: SparkSession, columns: Sequence[str]) -> DataFrameReader:
    """Return a reader for this CSV dialect that loads all columns as unmodified strings."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True)
