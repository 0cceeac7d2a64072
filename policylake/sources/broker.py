"""Message sources backed by a live Kafka cluster or a Parquet archive of its records.

Both return the same schema, so every job runs unchanged on either.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_micros
from pyspark.sql.streaming import DataStreamReader

from policylake.functions.times import as_utc, from_epoch_micros, in_time_range
from policylake.schemas import (
    EVENT_TOPIC,
    MESSAGE_KEY,
    MESSAGES,
    ORDER_TABLES,
    Columns,
    to_ddl,
)
from policylake.session import get_shuffle_partitions, create_small_df
from policylake.sources.dataset import Dataset, stream_files
from policylake.storage import Location, snapshot, create_temp_dir

Offsets = Mapping[int, int]
StartingOffsets = Literal["earliest", "latest"] | Mapping[str, Offsets]

# Sentinel values for a partition's earliest and latest offsets in the Kafka options.
KAFKA_EARLIEST = -2
KAFKA_LATEST = -1


@dataclass(frozen=True)
class MessageRange:
    """A half-open range [start, end) of a topic, by offset or by UTC record timestamp.

    Omitted bounds, including for individual partitions, default to earliest or latest.
    """

    start_offsets: Offsets | None = None
    end_offsets: Offsets | None = None
    start_time: datetime | None = None
    end_time: datetime | None = None

    def __post_init__(self) -> None:
        if self.start_offsets is not None and self.start_time is not None:
            raise ValueError("a range starts either at offsets or at a time")
        if self.end_offsets is not None and self.end_time is not None:
            raise ValueError("a range ends either at offsets or at a time")

    def holds(self) -> Column:
        """Return a predicate that matches messages within the range."""
        in_range = in_time_range("record_time", self.start_time, self.end_time)
        offset = col("msg_offset")
        if self.start_offsets:
            in_range &= coalesce(
                offset >= get_partition_offset(self.start_offsets), lit(True)
            )
        if self.end_offsets:
            in_range &= coalesce(
                offset < get_partition_offset(self.end_offsets), lit(True)
            )
        return in_range


@dataclass(frozen=True)
class Intake:
    """Starting offsets for a stream with no checkpoint, and per-batch rate limits.

    Kafka uses `limit` (messages) and an archive uses `file_limit`. Data over the limit is
    deferred to later batches, not dropped.
    """

    starting_offsets: StartingOffsets = "earliest"
    limit: int = 5000
    file_limit: int | None = 1000

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise ValueError("a batch must take at least one message")


class MessageSource(Protocol):
    """Interface for reading and publishing topic messages with the schemas.MESSAGES schema."""

    def stream(
        self, topics: Sequence[str], read_options: Intake = Intake()
    ) -> DataFrame:
        """Subscribe to the topics and return a streaming DataFrame."""

    def read(
        self, topics: Sequence[str], message_range: MessageRange = MessageRange()
    ) -> DataFrame:
        """Batch-read the topics' messages within the range."""

    def ends(self, counts: Mapping[str, int]) -> DataFrame:
        """Read at least the last `counts[topic]` messages from each partition of each topic."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages to their topics and partitions, preserving offset order per key."""

    def next_offsets(self, topic: str) -> Offsets:
        """Return the next offset to assign in each partition. Omitted partitions start at 0."""


@dataclass(frozen=True)
class MessageArchive:
    """Broker records archived in a Parquet file or directory."""

    location: Location

    @classmethod
    def of(cls, dataset: Dataset) -> "MessageArchive":
        """Create an archive backed by the dataset's topic_messages table."""
        return cls(dataset.location("topic_messages"))

    def stream(
        self, topics: Sequence[str], read_options: Intake = Intake()
    ) -> DataFrame:
        return filter_by_subscription(
            stream_files(self.location, MESSAGES, read_options.file_limit),
            topics,
            read_options,
        )

    def read(
        self, topics: Sequence[str], message_range: MessageRange = MessageRange()
    ) -> DataFrame:
        locations = [self.location]
        if (self.location.any_name() or "").startswith("of_topic="):
            excluded_dirs = {
                f"of_topic={topic}" for topic in (EVENT_TOPIC, *ORDER_TABLES)
            }
            excluded_dirs -= {f"of_topic={topic}" for topic in topics}
            locations = [
                self.location / name
                for name in self.location.names()
                if name not in excluded_dirs
            ]
        return self._scan(locations).filter(
            col("topic").isin(*topics) & message_range.holds()
        )

    def read_all(self, headers: Columns = {}) -> DataFrame:
        """Read all messages, including the extra publisher-supplied columns in `headers`."""
        return self._scan([self.location], headers)

    def ends(self, counts: Mapping[str, int]) -> DataFrame:
        return self.read(list(counts))

    def publish(self, messages: DataFrame) -> None:
        # Partition by copies of topic and partition_id so that each file stays self-contained.
        partition_columns = {
            "of_topic": col("topic"),
            "of_partition": col("partition_id"),
        }
        (
            messages.withColumns(partition_columns)
            .repartitionByRange(*MESSAGE_KEY)
            .sortWithinPartitions(*partition_columns, "msg_offset")
            .write.partitionBy(*partition_columns)
            .mode("append")
            .parquet(self.location.path)
        )

    def next_offsets(self, topic: str) -> Offsets:
        if self.location.any_name() is None:
            return {}
        end_offsets = (
            self.read([topic]).groupBy("partition_id").agg(F.max("msg_offset") + 1)
        )
        return dict(end_offsets.collect())

    def _scan(self, locations: Sequence[Location], headers: Columns = {}) -> DataFrame:
        reader = self.location.spark.read.schema(to_ddl({**MESSAGES, **headers}))
        return reader.option("recursiveFileLookup", True).parquet(
            *(location.path for location in locations)
        )


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka message source. Requires the spark-sql-kafka connector on the classpath.

    Messages that expire before being read are skipped; reports.broker.find_offset_gaps detects
    them. `options` are passed through to the connector, for example for authentication.
    """

    spark: SparkSession
    servers: str
    topic_prefixes: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(
        self, topics: Sequence[str], read_options: Intake = Intake()
    ) -> DataFrame:
        records = self.records(
            self.spark.readStream, self.stream_options(topics, read_options)
        )
        return self._messages(records)

    def read(
        self, topics: Sequence[str], message_range: MessageRange = MessageRange()
    ) -> DataFrame:
        records = self.records(
            self.spark.read, self.range_options(topics, message_range)
        )
        # Filter again: Kafka resolves times to offsets, but timestamps can be slightly out of order.
        return self._messages(records).filter(message_range.holds())

    def ends(self, counts: Mapping[str, int]) -> DataFrame:
        latest_messages = create_small_df(self.spark, [], MESSAGES)
        for topic, end_offsets in self.end_offsets(list(counts)).items():
            latest_messages = latest_messages.unionByName(
                self._tail(topic, end_offsets, counts[topic])
            )
        return latest_messages

    def end_offsets(self, topics: Sequence[str]) -> dict[str, Offsets]:
        """Fetch each partition's end offset from the progress of a no-op stream started at latest."""
        if not topics:
            return {}
        records = self.records(
            self.spark.readStream, self.stream_options(topics, Intake("latest"))
        )
        checkpoint_dir = create_temp_dir(self.spark)
        writer = records.writeStream.option("checkpointLocation", checkpoint_dir.path)
        query = writer.format("noop").trigger(availableNow=True).start()
        query.awaitTermination()
        checkpoint_dir.remove()
        sources = (
            json.loads(query.lastProgress.json)["sources"] if query.lastProgress else []
        )
        logical_names = self._own_names()
        return {
            logical_names.get(name, name): {
                int(partition): offset for partition, offset in offsets.items()
            }
            for source in sources
            for name, offsets in (source["endOffset"] or {}).items()
        }

    def publish(self, messages: DataFrame) -> None:
        records = to_kafka_records(messages).replace(
            self._broker_names(), subset=["topic"]
        )
        writer = records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.options(**self.options).save()

    def next_offsets(self, topic: str) -> Offsets:
        # Kafka assigns its own offsets; the publisher's offsets only determine send order.
        return {}

    def records(
        self, reader: DataFrameReader | DataStreamReader, options: Mapping[str, str]
    ) -> DataFrame:
        """Load raw records through the Kafka connector."""
        return reader.format("kafka").options(**options).load()

    def stream_options(
        self, topics: Sequence[str], read_options: Intake
    ) -> dict[str, str]:
        """Build the connector options for a streaming read."""
        starting_offsets = read_options.starting_offsets
        if not isinstance(starting_offsets, str):
            starting_offsets = self._offsets(
                starting_offsets, self.end_offsets(topics), KAFKA_EARLIEST
            )
        options = {
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": str(read_options.limit),
        }
        return {**self._subscription(topics), **options, **self.options}

    def range_options(
        self,
        topics: Sequence[str],
        message_range: MessageRange,
        partitions: Mapping[str, Collection[int]] | None = None,
    ) -> dict[str, str]:
        """Build the connector options for a range read, fetching `partitions` from Kafka if needed."""
        if partitions is None and (
            message_range.start_offsets or message_range.end_offsets
        ):
            partitions = self.end_offsets(topics)
        options = {"startingOffsetsByTimestampStrategy": "latest"}
        bounds = (
            (
                "starting",
                message_range.start_time,
                message_range.start_offsets,
                "earliest",
                KAFKA_EARLIEST,
            ),
            (
                "ending",
                message_range.end_time,
                message_range.end_offsets,
                "latest",
                KAFKA_LATEST,
            ),
        )
        for prefix, timestamp, offsets, default, sentinel in bounds:
            if timestamp is not None:
                millis = (as_utc(timestamp) - datetime(1970, 1, 1)) // timedelta(
                    milliseconds=1
                )
                options[f"{prefix}Timestamp"] = str(millis)
            elif offsets:
                topic_offsets = dict.fromkeys(topics, offsets)
                options[f"{prefix}Offsets"] = self._offsets(
                    topic_offsets, partitions, sentinel
                )
            else:
                options[f"{prefix}Offsets"] = default
        return {**self._subscription(topics), **options, **self.options}

    def _tail(self, topic: str, end_offsets: Offsets, min_count: int) -> DataFrame:
        """Read each partition's tail, widening the lookback if offset gaps leave too few messages."""
        lookback = dict.fromkeys(end_offsets, min_count)
        while True:
            start_offsets = {
                partition: max(end - lookback[partition], 0)
                for partition, end in end_offsets.items()
            }
            options = self.range_options(
                [topic], MessageRange(start_offsets, end_offsets), {topic: end_offsets}
            )
            messages = snapshot(self._messages(self.records(self.spark.read, options)))
            counts = dict(messages.groupBy("partition_id").count().collect())
            incomplete_partitions = [
                p
                for p in end_offsets
                if start_offsets[p] and counts.get(p, 0) < min_count
            ]
            if not incomplete_partitions:
                return messages
            lookback |= {
                partition: 16 * lookback[partition]
                for partition in incomplete_partitions
            }

    def _subscription(self, topics: Sequence[str]) -> dict[str, str]:
        prefixed_names = self._broker_names()
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(prefixed_names.get(topic, topic) for topic in topics),
            "failOnDataLoss": "false",
            # Without this, each of the few Kafka partitions would be read by a single task.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def _broker_names(self) -> dict[str, str]:
        return {topic: prefix + topic for topic, prefix in self.topic_prefixes.items()}

    def _own_names(self) -> dict[str, str]:
        return {name: topic for topic, name in self._broker_names().items()}

    def _offsets(
        self,
        topic_offsets: Mapping[str, Offsets],
        partitions: Mapping[str, Collection[int]],
        default: int,
    ) -> str:
        """Serialize offsets to JSON. Kafka requires entries for exactly the existing partitions."""
        prefixed_names = self._broker_names()
        return json.dumps(
            {
                prefixed_names.get(topic, topic): {
                    p: topic_offsets.get(topic, {}).get(p, default)
                    for p in partition_ids
                }
                for topic, partition_ids in partitions.items()
            }
        )

    def _messages(self, records: DataFrame) -> DataFrame:
        return from_kafka_records(records).replace(self._own_names(), subset=["topic"])


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the schemas.MESSAGES schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        from_epoch_micros(unix_micros("timestamp")).alias("record_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink.

    Kafka only guarantees ordering per producer. Tasks write in parallel, but all messages for a
    key go through one task, as do a partition's null-key messages. Timestamps are omitted so that
    records get the broker's time and old events do not expire on arrival.
    """
    num_partitions = get_shuffle_partitions(messages.sparkSession)
    return (
        messages.repartition(num_partitions, "topic", "partition_id", "msg_key")
        .sortWithinPartitions(*MESSAGE_KEY)
        .select(
            "topic",
            col("partition_id").cast("int").alias("partition"),
            col("msg_key").alias("key"),
            col("payload").alias("value"),
        )
    )


def filter_by_subscription(
    messages: DataFrame, topics: Sequence[str], read_options: Intake
) -> DataFrame:
    """Filter archived messages to the subscribed topics, at or after the starting offsets."""
    starting_offsets = read_options.starting_offsets
    if starting_offsets == "latest":
        raise ValueError(
            "recorded messages have no moving end; start at 'earliest' or at offsets"
        )
    predicate = col("topic").isin(*topics)
    if starting_offsets != "earliest":
        for topic, offsets in starting_offsets.items():
            predicate &= (col("topic") != topic) | MessageRange(
                start_offsets=offsets
            ).holds()
    return messages.filter(predicate)


def get_partition_offset(offsets: Offsets) -> Column:
    """Look up the offset for each message's partition; null if missing or negative."""
    map_entries = [
        f"{partition:d}L, {offset:d}L"
        for partition, offset in offsets.items()
        if offset >= 0
    ]
    return expr(
        f"try_element_at(map({', '.join(map_entries)}), partition_id)"
        if map_entries
        else "NULL"
    )
