"""CSV I/O: lossless exports for other tools, and raw input files read as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from demandlab.functions.sql import to_named_columns
from demandlab.operators.joins import lookup_join, checkpoint_and_measure
from demandlab.operators.missing import nullify_non_finite
from demandlab.runtime import checkpoint
from demandlab.sources import files

# RFC 4180 in UTF-8, preserving leading/trailing whitespace and embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
MAX_ROWS_PER_FILE = 1_000_000


def write_csv(table: DataFrame, folder: str) -> None:
    """Write CSV files with headers, overwriting any previous export.

    Nulls, NaN, infinities and empty strings are written as empty fields.
    """
    files.register_output_path(table.sparkSession, folder)
    (
        nullify_non_finite(table)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=MAX_ROWS_PER_FILE)
        .csv(folder)
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or value does not match the schema."""
    files.require_path(spark, folder)
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(folder)
    )


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a folder of CSV files, based on file extension."""
    if files.is_file(spark, path):
        return path.lower().endswith(".csv")
    return bool(files.glob_paths(spark, path, "*.{csv,CSV}"))


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share the same header, with every column as a string."""
    options = {name: value for name, value in _CSV_OPTIONS.items() if name != "lineSep"}
    reader = spark.read.options(
        **options, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as rows of file_name, line_no (1-based) and line_text.

    Large files are split across tasks. Each task assigns consecutive IDs within its split,
    and a running total of split line counts per file converts those IDs to line numbers.
    """
    files.require_path(spark, path)
    lines_df = checkpoint(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS counter",
            "value AS line_text",
        )
    )
    split_keys = ["file_name", "split_start"]
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(*to_named_columns(n_lines="count(*)", last_counter="max(counter)"))
        .select(*split_keys, (running_total - col("last_counter")).alias("offset"))
    )
    return lookup_join(
        lines_df, checkpoint_and_measure(offsets_df), split_keys
    ).selectExpr("file_name", "counter + offset AS line_no", "line_text")
