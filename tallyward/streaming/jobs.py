"""Base class and helpers for streaming jobs: storage, checkpointing and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyward.invoices.rules import InvoiceRules
from tallyward.rulebook import pin_rules
from tallyward.session import configured
from tallyward.sources.stored import StoredTable
from tallyward.transfusions.rules import AuditRules

# The file source stops tracking, and then ignores, files this much older than the newest file.
MAX_FILE_AGE = "36500d"
# Number of salt buckets that a key's rows are distributed across before the final deduplication.
DEDUP_SALT_BUCKETS = 16

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_HDFS_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for streaming jobs that maintain their tables and checkpoint under ``folder``.

    Spark can replay the last batch after a restart. :meth:`apply` must therefore either be
    idempotent itself or write through :func:`write_batch_idempotently`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: InvoiceRules | AuditRules | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, where Spark manages state."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of new or updated rows from :meth:`transform` to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``.

        Without an interval, the query processes all available input and stops.

        ``partitions`` overrides the shuffle partition count for this query, since a value tuned for
        full tables is too high for micro-batches. Spark fixes the number of state partitions on the
        first run. State is kept in RocksDB rather than on the heap, unless the session configures
        a non-default state store provider.
        """
        if self.rules is not None:
            pin_rules(self.spark, self.folder, self.rules)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
        )
        settings = {_SHUFFLE_PARTITIONS_SETTING: str(partitions)} if partitions else {}
        if self.spark.conf.get(_STATE_STORE_SETTING) == _HDFS_PROVIDER:
            settings[_STATE_STORE_SETTING] = _ROCKSDB_PROVIDER
        # The query copies the session config at startup, so a temporary override is enough.
        with configured(self.spark, settings):
            return writer.start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(stream, partitions=partitions).awaitTermination()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def write_batch_idempotently(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Write a batch unless it is already committed. Upsert if the table has a key, else append."""
    if table.progress().get("batch_id", -1) < batch_id:
        write = table.upsert if table.key else table.append
        write(df, {"batch_id": batch_id})
    else:
        # Force evaluation: Spark only commits aggregation state when the output is computed.
        df.write.format("noop").mode("append").save()


def deduplicate_keys(
    stream: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the batch where it first appears.

    Only keys are kept in state. Rows are first deduplicated within up to ``DEDUP_SALT_BUCKETS``
    buckets, assigned by hashing ``salt_columns``, so a hot key's rows do not all go to one task.
    """
    salt = pmod(xxhash64(*salt_columns), lit(DEDUP_SALT_BUCKETS)).alias("_salt")
    return stream.select(*keys, salt).dropDuplicates().drop("_salt").dropDuplicates()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch to avoid recomputing it on reuse, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
