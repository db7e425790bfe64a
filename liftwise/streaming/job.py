"""Base classes for streaming jobs: checkpointing, exactly-once output and historical backfill."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from liftwise.session import is_local, scoped_settings
from liftwise.sizing import compute_task_settings
from liftwise.sources.arrivals import build_equal_period_filters
from liftwise.sources.files import Folder
from liftwise.sources.schemas import DELIVERED_EVENTS, DELIVERED_PAYMENTS
from liftwise.sources.versioned import Draft, VersionedFolder
from liftwise.streaming.backlog import LANDING, PERIOD, Backlog

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Readers of a result have this many batches to finish before its files may be deleted.
KEPT_VERSIONS = 30

# Approximate size of an event or payment row in Parquet.
_STORED_ROW_BYTES = 18

_SCHEMAS = {"events": DELIVERED_EVENTS, "payments": DELIVERED_PAYMENTS}


@dataclass(frozen=True)
class StreamInput:
    """An `events` or `payments` input stream, with an optional projection and row filter."""

    name: str
    columns: Sequence[str] = ()
    condition: Column | None = None

    @property
    def schema(self) -> StructType:
        full_schema = _SCHEMAS[self.name]
        return StructType(
            [full_schema[name] for name in self.columns or full_schema.names]
        )

    def narrow(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        filtered_df = df if self.condition is None else df.filter(self.condition)
        return filtered_df.select(*self.schema.names, *extra_columns)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults for the settings not already configured on the session."""
    # State grows with the number of users, so keep it on disk.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        # Every batch commits every state partition, and small partitions are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, landing folders and tables under one folder.

    Micro-batch n publishes all its tables as version n + 1. On restart Spark replays the last
    batch, which is applied only if it has not been committed yet. The job compacts appended tables
    as it runs, and deletes only the old versions that it has written itself since it started.
    """

    default_disorder = timedelta(hours=1)

    def __init__(
        self, spark: SparkSession, folder: str, watermark_delay: timedelta | None = None
    ):
        """`watermark_delay` is how far a row may lag the latest arrival in earlier batches."""
        self.disorder = (
            self.default_disorder if watermark_delay is None else watermark_delay
        )
        self.spark = spark
        self.folder = folder
        self.tables = VersionedFolder(spark, f"{folder}/tables", KEPT_VERSIONS)

    @property
    @abstractmethod
    def inputs(self) -> list[StreamInput]:
        """The streams that the job reads."""

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that turn the inputs into a single stream."""
        (stream,) = streams
        return stream

    @abstractmethod
    def merge(self, batch_df: DataFrame, draft: Draft) -> None:
        """Write the next version of the tables. A stateful batch may be read only once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def note_arrivals(self, draft: Draft, name: str, df: DataFrame) -> datetime:
        """Advance an input's `received_at` watermark and return the batch's latest arrival time.

        A row behind the watermark fails the batch, since dropping it would give a wrong result.
        """
        earliest, latest = df.agg(F.min("received_at"), F.max("received_at")).first()
        if latest is not None:
            if earliest < (draft.watermark(name) or earliest):
                raise ValueError(
                    f"{name} must come in received_at order, but {earliest} is behind the "
                    f"watermark {draft.watermark(name)}"
                )
            draft.advance_watermark(name, latest - self.disorder)
        return latest or datetime.min

    def landing(self, name: str) -> str:
        """Return the landing folder for the named input's Parquet files."""
        return f"{self.folder}/{LANDING}/{name}"

    def start(
        self,
        streams: Sequence[DataFrame] = (),
        after_batch: Callable[[], object] = lambda: None,
        **trigger_options,
    ) -> StreamingQuery:
        """Start or resume the job on the given streams, defaulting to its landing folders.

        Without options for `DataStreamWriter.trigger`, it processes the available data and stops.
        `after_batch` is called after each batch is published.
        """
        has_checkpoint = Folder(self.spark, self.folder).contains("checkpoint")
        if self._batches_done() and not has_checkpoint:
            # Batch IDs would restart at 0, so new batches would be skipped as already applied.
            raise FileNotFoundError(
                f"{self.folder} holds tables but has lost its checkpoint"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.tables.apply_in_order(
                batch_id, partial(self._merge_and_compact, batch_df)
            ):
                # The batch is already committed, but Spark's state advances only when it is read.
                batch_df.write.format("noop").mode("append").save()
            after_batch()

        pairs = zip(self.inputs, streams or map(self._landed, self.inputs), strict=True)
        writer = (
            self.transform(*(source.narrow(stream) for source, stream in pairs))
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger_options or {"availableNow": True}))
        )
        with scoped_settings(self.spark, _state_settings(self.spark)):
            return writer.start()

    def deliver(self, *batches: DataFrame) -> None:
        """Write one batch to each landing folder, then run from the checkpoint until caught up."""
        for source, batch_df in zip(self.inputs, batches, strict=True):
            source.narrow(batch_df).write.mode("append").parquet(
                self.landing(source.name)
            )
        self.start().awaitTermination()

    def backfill(self, *history: DataFrame, batches: int | None = None) -> DataFrame:
        """Replay historical data through a new job in arrival order and return the result.

        A single pass partitions the history into periods, which are moved into the landing folders
        between batches. By default, the number of periods depends on the data size. Repeating an
        interrupted call resumes it, and a completed call deletes its staged copy of the history.
        The task count, for both the partitioning pass and the batches, scales with the data size.
        """
        estimated_bytes = _STORED_ROW_BYTES * sum(df.count() for df in history)
        with scoped_settings(
            self.spark, compute_task_settings(self.spark, estimated_bytes)
        ):
            self._replay(history, batches)
        return self.result()

    def _replay(self, history: Sequence[DataFrame], batches: int | None) -> None:
        backlog = Backlog(self.spark, self.folder)
        if not backlog.exists():
            self._fill(backlog, history, batches)

        def land_next_period() -> None:
            for source in self.inputs:
                backlog.land(source.name, self._batches_done())

        land_next_period()
        query = self.start(after_batch=land_next_period, processingTime="0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        backlog.remove_own_parts()

    def _merge_and_compact(self, batch_df: DataFrame, draft: Draft) -> None:
        self.merge(batch_df, draft)
        for name in list(draft.tables):
            draft.compact(name)

    def _batches_done(self) -> int:
        return self.tables.current().number

    def _landed(self, source: StreamInput) -> DataFrame:
        reader = self.spark.readStream.schema(source.schema)
        return reader.parquet(self.landing(source.name), recursiveFileLookup=True)

    def _fill(
        self, backlog: Backlog, history: Sequence[DataFrame], batches: int | None
    ) -> None:
        if self._batches_done():
            raise ValueError(
                f"{self.folder} already holds batches, but a backfill must come first"
            )
        period_filters = build_equal_period_filters(history, batches)
        period = coalesce(
            *(when(condition, i) for i, condition in enumerate(period_filters))
        )
        pairs = zip(self.inputs, history, strict=True)
        input_dfs = {
            source.name: source.narrow(df, period.alias(PERIOD)) for source, df in pairs
        }
        backlog.write(input_dfs, len(period_filters))


class UserLookupJob(StreamJob):
    """A job that joins its stream to a users table, which is assumed to be static."""

    def __init__(
        self, users: DataFrame, folder: str, watermark_delay: timedelta | None = None
    ):
        super().__init__(users.sparkSession, folder, watermark_delay)
        self.users = users
