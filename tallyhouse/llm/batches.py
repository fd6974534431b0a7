"""Apply vectorized functions to a DataFrame in Arrow batches of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.llm.storage import create_file
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import new_scratch_path

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
_ARCHIVE_NAME = "tallyhouse-modules.zip"


class OutputSchema:
    """An output schema in both its Spark and Arrow representations."""

    def __init__(self, schema_ddl: str) -> None:
        self.spark = StructType.fromDDL(schema_ddl)
        self.arrow = to_arrow_schema(self.spark)

    def batch(self, columns: Sequence) -> pa.RecordBatch:
        """Build a record batch from lists, NumPy or Arrow arrays, cast to the schema's types."""
        arrays = [
            (
                column.cast(dtype)
                if isinstance(column, pa.Array)
                else pa.array(column, dtype)
            )
            for column, dtype in zip(columns, self.arrow.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=self.arrow)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it yields column lists matching the schema."""
    output_schema = OutputSchema(schema_ddl)
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(output_schema.batch, func(batches)), output_schema.spark
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each batch; it returns a list of columns matching the schema."""
    return map_partitions(df, lambda batches: map(func, batches), schema_ddl)


def with_batch_columns(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema_ddl: str
) -> DataFrame:
    """Append the columns that ``func`` returns for each batch, replacing any with the same name."""
    added_schema = OutputSchema(schema_ddl)
    keep_indices = [
        i
        for i, name in enumerate(df.columns)
        if name.lower() not in added_schema.spark.names
    ]
    schema = StructType(
        [df.schema[i] for i in keep_indices] + added_schema.spark.fields
    )

    def append_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        arrays = (
            batch.select(keep_indices).columns + added_schema.batch(func(batch)).columns
        )
        return pa.RecordBatch.from_arrays(arrays, schema.names)

    # Spark resolves columns by name, which fails for dotted or duplicate names.
    names = [name.lower() for name in df.columns]
    safe_names = [
        name if name.isidentifier() and names.count(name) == 1 else str(i)
        for i, name in enumerate(names)
    ]
    prepare_workers(df.sparkSession)
    return df.toDF(*safe_names).mapInArrow(
        lambda batches: map(append_columns, batches), schema
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured.

    Vectorized code needs about 10x the text size in memory, and Spark's default limit is 64 MB.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_BYTES)
    package_dir = Path(tallyhouse.__file__).parent
    is_shipped = any(
        file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
    )
    if package_dir.is_dir() and not is_shipped:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        uri = f"{Folder(spark, new_scratch_path(spark, 'code')).absolute()}/{_ARCHIVE_NAME}"
        with create_file(uri) as file:
            file.write(buffer.getvalue())
        spark.sparkContext.addPyFile(uri)


def sanitize_utf8(column: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    column = column.cast(pa.string()).fill_null("")
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        raw_values = column.view(pa.binary()).to_pylist()
        return pa.array(
            [value.decode(errors="replace") for value in raw_values], pa.string()
        )
    return column
