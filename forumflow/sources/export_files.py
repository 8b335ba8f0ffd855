"""CSV export files: names, paths, serialization, reading and checksums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import DATASETS, Dataset, field_of
from forumflow.functions.cases import switch
from forumflow.functions.csv import BYTE_ORDER_MARK, escape_csv_field, csv_fields
from forumflow.functions.dates import format_iso_timestamp, format_export_timestamp
from forumflow.sources.file_records import list_files, read_records
from forumflow.sources.storage import stage

CSV_FOLDER = "csv"


def export_name() -> Column:
    """Build the export name from the row's dataset, date range or year, and ``started_at``."""
    mode = F.col("mode")
    start_date = F.col("start_date")
    window_label = F.when(
        mode == "range", F.concat_ws("_to_", start_date, "end_date")
    ).when(mode == "year", F.year(start_date).cast("string"))
    return F.concat_ws(
        "_", "dataset", window_label, format_export_timestamp("started_at")
    )


def export_path(*partition_cols: str) -> Column:
    """Build the file path for the row's ``export_name``, e.g. csv/site=a.org/run_id=7/name.csv.

    The path is null if there is no export name. Partition values are percent-encoded, so any site
    can be recovered from its path.
    """
    parts = [F.lit(CSV_FOLDER)]
    for name in partition_cols:
        value = F.url_encode(F.col(name).cast("string"))
        for char, escaped in (("+", "%20"), ("*", "%2A")):
            value = F.replace(value, F.lit(char), F.lit(escaped))
        parts += [F.lit(f"/{name}="), value]
    return F.concat(*parts, F.lit("/"), "export_name", F.lit(".csv"))


def to_export_lines(df: DataFrame, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Serialize records that have a ``path`` and ``row_no`` as CSV lines.

    The header is prepended to the first line of each file.
    """
    fields = {
        field_of(column) for dataset in datasets for column in dataset.csv_columns
    }
    formatted_df = df.withColumn(
        "crawled_at", format_iso_timestamp("crawled_at")
    ).withColumns({field: escape_csv_field(field) for field in sorted(fields)})
    dataset = F.col("dataset")
    header = switch(
        dataset, {d.name: f"{BYTE_ORDER_MARK}{d.csv_header}\n" for d in datasets}
    )
    record = switch(
        dataset,
        {d.name: F.concat_ws(",", *map(field_of, d.csv_columns)) for d in datasets},
    )
    line = F.concat_ws("", F.when(F.col("row_no") == 1, header), record, F.lit("\n"))
    return formatted_df.select(
        "path", F.col("row_no").alias("line_no"), line.alias("line")
    )


def read_export_files(
    spark: SparkSession, root: str, *partition_cols: str
) -> DataFrame:
    """Read all records of the export files under ``root``, using only their paths and contents.

    Returns ``dataset``, ``record_no`` (0 for the header), ``file_name``, the values as ``fields``,
    and a string column for each of the ``partition_cols`` that were passed to ``export_path``.
    """
    records = stage(_read_export_records(spark, root), "csv_records")
    num_columns = switch(
        _dataset_from_path(), {d.name: len(d.csv_columns) for d in DATASETS}
    )
    parsed_fields = csv_fields(F.make_valid_utf8(F.col("record").cast("string")))
    fields = F.slice(
        F.concat(parsed_fields, F.array_repeat(F.lit(""), num_columns)), 1, num_columns
    ).alias("fields")
    path_parts = F.split("path", "/")
    partition_values = [
        F.url_decode(F.substring_index(F.element_at(path_parts, index), "=", -1)).alias(
            name
        )
        for index, name in enumerate(partition_cols, -len(partition_cols) - 1)
    ]
    dataset = _dataset_from_path().alias("dataset")
    file_name = F.element_at(path_parts, -1).alias("file_name")
    return records.select(dataset, "record_no", file_name, fields, *partition_values)


def compute_line_checksums(lines: DataFrame) -> DataFrame:
    """Compute the expected ``records``, ``bytes`` and ``checksum`` per ``path``.

    ``lines`` is the output of ``to_export_lines``. Each record is hashed with its position, which
    makes the checksum order-sensitive without shuffling any text.
    """
    header, first_record = (F.split("line", "\n", 2)[part] for part in range(2))
    header_without_bom = F.concat(
        F.substr(header, F.lit(len(BYTE_ORDER_MARK) + 1)), F.lit("\n")
    )
    first_line_hash = _hash_with_position(
        F.lit(0), F.xxhash64(header_without_bom)
    ).bitwiseXOR(_hash_with_position(F.lit(1), F.xxhash64(first_record)))
    line_hash = _hash_with_position(F.col("line_no"), F.xxhash64("line"))
    return lines.groupBy("path").agg(
        F.count("*").alias("records"),
        F.sum(F.octet_length("line")).alias("bytes"),
        F.bit_xor(
            F.when(F.col("line_no") == 1, first_line_hash).otherwise(line_hash)
        ).alias("checksum"),
    )


def compute_file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Compute the ``compute_line_checksums`` metrics from non-empty export files under ``root``."""
    return (
        _read_export_records(spark, root)
        .groupBy("path")
        .agg(
            F.max("record_no").alias("records"),
            F.max("file_bytes").alias("bytes"),
            F.bit_xor(
                _hash_with_position(F.col("record_no"), F.xxhash64("record"))
            ).alias("checksum"),
        )
    )


def _hash_with_position(position: Column, line_hash: Column) -> Column:
    return F.xxhash64(position.cast("bigint"), line_hash)


def _dataset_from_path() -> Column:
    """Extract the dataset from the file name in ``path``, or '' if it is not an export name."""
    dataset_pattern = "|".join(dataset.name for dataset in DATASETS)
    return F.regexp_extract(
        F.substring_index("path", "/", -1), rf"(?s)\A({dataset_pattern})_.*\.csv\z", 1
    )


def _read_export_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the export files with ``read_records``. Site and run counts can both be very large."""
    files = list_files(spark, root, CSV_FOLDER, levels=2)
    return read_records(root, files.filter(_dataset_from_path() != ""))
