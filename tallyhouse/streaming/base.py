"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.staging import get_accepted_rows, get_rejected_rows
from tallyhouse.sources.bucketed import CHANGE, Batch, BucketedTable, ChangeLog
from tallyhouse.sources.csv_files import (
    MALFORMED_LINE,
    filter_malformed_lines,
    read_by_position,
    filter_valid_lines,
)
from tallyhouse.sources.tables import Table

FILES_PER_BATCH = 1000

# Without a watermark, state outgrows memory. Session settings override these defaults.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

QUARANTINE = Table(
    "quarantine", {"batch": "bigint", "reason": "string", "raw_row": "string"}
)


def read_file_stream(
    spark: SparkSession,
    table: Table,
    input_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    csv_encoding: str | None = None,
) -> DataFrame:
    """Read the files arriving in ``input_dir`` as a stream with the table's declared schema.

    Reads Parquet by default, or CSV if ``csv_encoding`` is set. CSV requires all-string columns.
    """
    # Raise maxFileAge: by default Spark skips files over a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )
    if csv_encoding is None:
        return reader.schema(table.schema).parquet(input_dir)
    if set(table.columns.values()) != {"string"}:
        raise ValueError(f"{table.name} has typed columns and must arrive as Parquet")
    return read_by_position(reader, input_dir, table.columns, csv_encoding)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse within the block. Losing an executor only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def merge_batch_into_totals(
    totals: BucketedTable, batch: Batch, rows: DataFrame, keys: Sequence[str]
) -> list[int]:
    """Add a batch's non-key columns to the stored totals and return the affected buckets."""
    sum_exprs = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    with cached(rows):
        affected_buckets = totals.buckets_of(rows)
        merged_df = (
            rows.unionByName(totals.read(affected_buckets))
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        totals.replace(batch, affected_buckets, merged_df)
    return affected_buckets


class StreamingJob(ABC):
    """Base class for jobs that maintain tables in ``folder``, next to their checkpoint and state.

    CSV lines with the wrong number of fields are quarantined and never reach :meth:`prepare`.
    """

    OUTPUT_MODE = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    @abstractmethod
    def apply(self, batch: Batch, rows: DataFrame) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streams passed to :meth:`start` into the one that feeds :meth:`apply`.

        Output rows with ``reason`` and ``raw_row`` set are quarantined instead.
        """
        return stream_df

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval ``every``, or availableNow if unset."""
        for key, value in STATE_STORE_CONFIG.items():
            if self._spark.conf.get(key, None) is None:
                self._spark.conf.set(key, value)
        valid_streams = [
            filter_valid_lines(df) if MALFORMED_LINE in df.columns else df
            for df in streams
        ]
        changes_df = self.prepare(*valid_streams)
        for csv_df in (df for df in streams if MALFORMED_LINE in df.columns):
            changes_df = changes_df.unionByName(
                filter_malformed_lines(csv_df), allowMissingColumns=True
            )
        writer = changes_df.writeStream.outputMode(self.OUTPUT_MODE).foreachBatch(
            self._take_batch
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self._folder}/_progress"
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their batch ID and rejection reason."""
        return self._log(QUARANTINE).read().drop(CHANGE)

    def _take_batch(self, rows: DataFrame, batch_id: int) -> None:
        batch = Batch("stream", batch_id)
        with cached(rows):
            # Force evaluation, even on replay: Spark only updates state for rows it computes.
            rows.count()
            if "reason" not in rows.columns:
                self.apply(batch, rows)
                return
            self.apply(batch, get_accepted_rows(rows))
            rejected_df = get_rejected_rows(rows).withColumn("batch", lit(batch_id))
            self._log(QUARANTINE).append(batch, rejected_df)

    def _log(self, table: Table) -> ChangeLog:
        return ChangeLog(self._spark, self._folder, table)

    def _table(self, table: Table, bucket_expr: Column) -> BucketedTable:
        return BucketedTable(self._spark, self._folder, table, bucket_expr)
