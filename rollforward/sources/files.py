"""CSV I/O and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, min_by, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from rollforward.operators.joins import union_all

# Use RFC 4180 quoting, and preserve leading/trailing whitespace and microsecond precision.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class MissingColumnError(ValueError):
    """Raised when a CSV header is missing a column required by the schema."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, in a format that round-trips through ``read_csv``."""
    df.write.options(**CSV_OPTIONS, timestampFormat=CSV_TIMESTAMP_FORMAT).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = True
) -> DataFrame:
    """Read CSV files with headers. Empty strings become null.

    With a ``schema``, columns are matched by name regardless of their order in each file, and extras are dropped.
    A missing column raises ``MissingColumnError``, and a malformed value fails the read. Without a schema, types are
    inferred and all files must have the same header. Both modes need an extra pass over the data. With ``multiline``,
    values may contain line breaks but files are not splittable, so such input should be delivered as many files.
    """
    options = {**CSV_OPTIONS, "multiLine": multiline, "mode": "FAILFAST"}
    if schema is None:
        return spark.read.options(**options).csv(
            path, inferSchema=True, enforceSchema=False
        )
    target_schema = StructType.fromDDL(schema)
    file_groups = _group_files_by_header(spark, path)

    def read_group(header: str, files: list[str]) -> DataFrame:
        header_cols = next(csv.reader([header]))
        if missing := [name for name in target_schema.names if name not in header_cols]:
            raise MissingColumnError(
                f"{min(files)} lacks the column {', '.join(missing)}"
            )
        fields = [
            StructField(f"_unused_{index}", StringType())
            for index in range(len(header_cols))
        ]
        for field in target_schema:
            fields[header_cols.index(field.name)] = field
        df = spark.read.options(**options).csv(path, StructType(fields))
        # Spark pushes this filter down to the file listing, so each file is opened for only one header group.
        group_df = (
            df.filter(col("_metadata.file_path").isin(files))
            if len(file_groups) > 1
            else df
        )
        return group_df.select(*target_schema.names)

    return union_all(
        [read_group(*group) for group in file_groups]
        or [spark.read.csv(path, target_schema).limit(0)]
    )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    """Return each distinct header line with the paths of its files. Only one line per file is shuffled."""
    lines = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND value <> ''"
    )
    numbered_lines = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("line")
    )
    headers = numbered_lines.groupBy("file_path").agg(
        min_by("value", "line").alias("header")
    )
    return headers.groupBy("header").agg(collect_list("file_path")).collect()


class Folder:
    """Directory metadata operations using the Hadoop FileSystem API. Does not read or write file contents."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        if not entries:
            return []
        # Fetch the listing as a single "{path,path}" string to avoid several Py4J calls per entry.
        apache = self._spark._jvm.org.apache
        listing = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(entries)
        )
        parent = entries[0].getPath().toString().rpartition("/")[0]
        names = f",{listing[1:-1]}".split(f",{parent}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Folder) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


def list_data_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each data file's ``path`` and ``length`` in bytes, without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
