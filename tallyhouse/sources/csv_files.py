"""Read and write CSV as spreadsheets and databases do, with doubled quotes and multiline fields.

A file with quoted line breaks is not splittable, so a single task has to parse it. Large files are
repartitioned right after parsing so that downstream work runs in parallel. To parallelize parsing
too, split the export into many files, or pass ``multiline=False`` if no field has a line break.
"""

import math
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.text import identifier
from tallyhouse.sources.files import Folder

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
MALFORMED_LINE = "malformed_line"
WRONG_FIELD_COUNT = "wrong number of fields"
ROWS_PER_FILE = 1_000_000
# Minimum and maximum target input size per task.
TASK_BYTES = (8 << 20, 128 << 20)

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Spark only distinguishes null from an empty string if nullValue is non-empty.
_NULL_SENTINEL = "\0null\0"
_CRLF_HEADER_PATTERN = re.compile(rb'(?:"[^"]*+"|[^\r\n])*+\r')
_BYTE_ORDER_MARK = "\ufeff"


def write_csv(
    rows: DataFrame,
    path: str,
    encoding: str = UTF_8,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write CSV files with headers to a new directory. File name order preserves row order."""
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(path, header=True, encoding=encoding)


def read_csv(
    spark: SparkSession, path: str, encoding: str = UTF_8, multiline: bool = True
) -> DataFrame:
    """Like :func:`read_lines`, but a line with too few or too many fields fails the query."""
    df = read_lines(spark, path, encoding, multiline)
    malformed_line = col(MALFORMED_LINE)
    error = raise_error(
        concat(lit(f"Wrong number of fields in {path}: "), malformed_line)
    )
    return df.filter(when(malformed_line.isNull(), True).otherwise(error)).drop(
        MALFORMED_LINE
    )


def read_lines(
    spark: SparkSession, path: str, encoding: str = UTF_8, multiline: bool = True
) -> DataFrame:
    """Read all columns as strings, using the header names verbatim. Empty fields become null.

    A line with too few or too many fields also has its raw text stored in ``malformed_line``.
    Fails if the header has duplicate column names or differs between files.
    """
    header = read_header(spark, path, encoding, multiline)
    reader = spark.read.option("enforceSchema", False)
    return read_by_position(reader, path, header, encoding, multiline)


def read_header(
    spark: SparkSession, path: str, encoding: str = UTF_8, multiline: bool = True
) -> list[str]:
    """Read and validate the column names in the first line of a file."""
    reader = spark.read.options(**_CSV_OPTIONS, encoding=encoding, multiLine=multiline)
    first_line = reader.csv(path).first()
    if first_line is None:
        raise ValueError(f"No header line in {path}")
    header = [(name or "").removeprefix(_BYTE_ORDER_MARK) for name in first_line]
    if "" in header or len({name.lower() for name in header} - {MALFORMED_LINE}) < len(
        header
    ):
        raise ValueError(f"The header in {path} has empty or repeated names: {header}")
    return header


def read_by_position(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    columns: Iterable[str],
    encoding: str = UTF_8,
    multiline: bool = True,
) -> DataFrame:
    """Like :func:`read_lines` for a batch or stream, but skip headers and map columns by position.

    Lines may end in LF or CRLF. The separator is set explicitly for multiline input because
    Spark's auto-detection would normalize line breaks inside quoted fields.
    """
    names = list(columns)
    reader = reader.schema(_build_string_schema([*names, MALFORMED_LINE])).options(
        **_CSV_OPTIONS,
        header=True,
        encoding=encoding,
        multiLine=multiline,
        columnNameOfCorruptRecord=MALFORMED_LINE,
    )
    if not multiline:
        df = reader.csv(path)
    elif isinstance(reader, DataStreamReader):
        df = _strip_trailing_cr(reader.csv(path, lineSep="\n"), names[-1])
    else:
        df = _read_whole_files(reader, path)
    # Prevent column pruning: Spark only validates the field count if it parses every column.
    all_fields = concat_ws(",", *map(identifier, names))
    raw_line = when(col(MALFORMED_LINE) == "", all_fields).otherwise(
        col(MALFORMED_LINE)
    )
    return df.withColumn(MALFORMED_LINE, raw_line)


def filter_valid_lines(df: DataFrame) -> DataFrame:
    """Return the rows with the expected number of fields."""
    return df.filter(col(MALFORMED_LINE).isNull()).drop(MALFORMED_LINE)


def filter_malformed_lines(df: DataFrame) -> DataFrame:
    """Return malformed lines as quarantine records with ``reason`` and ``raw_row`` columns."""
    return df.filter(col(MALFORMED_LINE).isNotNull()).select(
        lit(WRONG_FIELD_COUNT).alias("reason"), col(MALFORMED_LINE).alias("raw_row")
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on values that do not match the schema.

    An unquoted empty field is null, and a quoted one is an empty string.
    """
    reader = spark.read.options(**_CSV_OPTIONS).schema(schema)
    return reader.csv(
        path, header=True, multiLine=True, mode="FAILFAST", nullValue=_NULL_SENTINEL
    )


def _read_whole_files(reader: DataFrameReader, path: str) -> DataFrame:
    """Read each file using its header's line ending, and repartition if any file is large."""
    lf_df, crlf_df = (reader.csv(path, lineSep=line_sep) for line_sep in ("\n", "\r\n"))
    spark = lf_df.sparkSession
    file_path = col("_metadata.file_path")
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", file_path)
        .collect()
    )
    folder = Folder(spark, path)
    crlf_flags = run_concurrently(
        spark,
        lambda file: bool(_CRLF_HEADER_PATTERN.match(folder.peek(file.path))),
        files,
    )
    crlf_files = [file.file_path for file, is_crlf in zip(files, crlf_flags) if is_crlf]
    df = crlf_df if crlf_files else lf_df
    if 0 < len(crlf_files) < len(files):
        df = crlf_df.filter(file_path.isin(crlf_files)).union(
            lf_df.filter(~file_path.isin(crlf_files))
        )

    (min_bytes, max_bytes), total_bytes = TASK_BYTES, sum(file.length for file in files)
    target_bytes = max(total_bytes / spark.sparkContext.defaultParallelism, min_bytes)
    if all(file.length <= 2 * target_bytes for file in files):
        return df
    return df.repartition(
        math.ceil(total_bytes / min(target_bytes, max_bytes)),
        monotonically_increasing_id(),
    )


def _strip_trailing_cr(df: DataFrame, last_column: str) -> DataFrame:
    """Strip the CR left in an unquoted last field when a CRLF file is split on LF.

    A stream cannot inspect its files in advance. A quoted last field that ends in CR and needs no
    quoting otherwise is therefore treated as unquoted and also loses its CR.
    """
    stripped = regexp_replace(identifier(last_column), r"^([^,\r\n]*+)\r\z", "$1")
    return df.withColumn(last_column, nullif(stripped, lit("")))


def _build_string_schema(columns: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
