"""The analytical warehouse tables, all stored under one root directory."""

from pyspark.sql import DataFrame, SparkSession

from policylake import schemas
from policylake.functions.times import HOUR, as_utc, interval_seconds, utc_now
from policylake.plans.purchases import WIDE_PURCHASE
from policylake.plans.revenue import ROLLUP, ROLLUP_KEY, PARTIAL_AGG_COLUMNS
from policylake.session import create_small_df
from policylake.sources.broker import MessageArchive, Offsets
from policylake.sources.dataset import Dataset
from policylake.sources.tables import (
    MonthPartitioning,
    DimensionTable,
    StreamBuffer,
    StoredTable,
    TableSpec,
    VersionedTable,
)
from policylake.storage import Location, create_temp_dir

EVENT_SORT_KEY = ("event_time", "event_hash")

USERS = TableSpec(schemas.USERS, sort_by=("user_id",))
EVENT_LOG = TableSpec(
    {**schemas.ENRICHED_EVENT, "dimension_version": "int", **schemas.MESSAGE_POSITION},
    key=schemas.EVENT_KEY,
    version=tuple(schemas.MESSAGE_POSITION),
    folders=MonthPartitioning("event_time"),
    sort_by=EVENT_SORT_KEY,
    bloom_filter_on="user_id",
)
REVENUE_HOURLY = TableSpec(
    ROLLUP,
    key=ROLLUP_KEY,
    folders=MonthPartitioning("window_start"),
    sort_by=ROLLUP_KEY,
)
ROLLUP_CORRECTIONS_SPEC = TableSpec(
    {**{name: ROLLUP[name] for name in ROLLUP_KEY}, **PARTIAL_AGG_COLUMNS}, ROLLUP_KEY
)
COUNTED_PURCHASE_SCHEMA = {
    name: schemas.ENRICHED_EVENT[name]
    for name in ("event_time", "channel", "city", "premium_amount")
}
PURCHASES_SPEC = TableSpec(
    WIDE_PURCHASE,
    key=schemas.PURCHASE_KEY,
    folders=MonthPartitioning("event_time"),
    sort_by=EVENT_SORT_KEY,
)
CHECK_RESULTS_SPEC = TableSpec(
    schemas.CHECK_RESULTS, folders=MonthPartitioning("ts"), sort_by=("check_name", "ts")
)
REJECTED_MESSAGES_SPEC = TableSpec(
    {
        "topic": "string",
        **schemas.MESSAGE_POSITION,
        "reason": "string",
        "field_name": "string",
        "payload": "string",
    },
    key=schemas.MESSAGE_KEY,
)
# File IDs restart with each load, so the key needs the line text to distinguish rejected lines.
REJECTED_LINES_SPEC = TableSpec(
    {**schemas.CSV_LINES, "reason": "string"}, key=tuple(schemas.CSV_LINES)
)


def mirror_spec(topic: str) -> TableSpec:
    """Return an order table's mirror spec: its columns plus each row's source message position."""
    is_financial = topic == schemas.FINANCIAL_TOPIC
    key = schemas.ORDER_KEY if is_financial else ("order_id",)
    return TableSpec(
        {
            **schemas.widen_column_types(schemas.ORDER_TABLES[topic]),
            **schemas.MESSAGE_POSITION,
        },
        key=key,
        version=tuple(schemas.MESSAGE_POSITION),
        sort_by=key,
        bloom_filter_on="user_id" if is_financial else None,
    )


class RollupTable(VersionedTable):
    """The revenue rollup, its window duration, and the state shared by its stream and repair jobs.

    `counted` holds the purchases fed to the stream. `corrections` holds the deltas between those
    and the repaired groups. Both are stored with the stream's checkpoint and are lost with it.
    """

    def __init__(self, location: Location, progress: Location) -> None:
        super().__init__(location, REVENUE_HOURLY)
        self.progress = progress
        self.counted = StreamBuffer(progress / "counted", COUNTED_PURCHASE_SCHEMA)
        self.corrections = VersionedTable(
            progress / "corrections", ROLLUP_CORRECTIONS_SPEC
        )
        self._window = location / "_window.json"

    def is_streamed(self) -> bool:
        return self.progress.exists()

    def window_seconds(self) -> int:
        return self._window.load_state().get("seconds", HOUR)

    def choose_window(self, window: str) -> None:
        """Set the window duration, e.g. '1 day'. It cannot be changed once the table has rows."""
        seconds = interval_seconds(window)
        if seconds != self.window_seconds():
            if self.exists() and not self.read().isEmpty():
                raise ValueError(
                    f"the rollup has windows of {self.window_seconds()} seconds"
                )
            self._window.save_state({"seconds": seconds})


class Warehouse:
    """The tables that the jobs and streams maintain. Each is created on first write."""

    def __init__(self, root: Location) -> None:
        self.spark = root.spark
        self.root = root
        self.users = DimensionTable(root / "users", USERS)
        self.event_log = VersionedTable(root / "event_log", EVENT_LOG)
        self.revenue_hourly = RollupTable(
            root / "revenue_hourly", self.progress("rollup")
        )
        self.purchases = VersionedTable(root / "purchases", PURCHASES_SPEC)
        self.mirrors = {
            topic: VersionedTable(root / f"{topic}_mirror", mirror_spec(topic))
            for topic in schemas.ORDER_TABLES
        }
        self.check_results = StoredTable(root / "check_results", CHECK_RESULTS_SPEC)
        self.refused_lines = StoredTable(root / "refused_lines", REJECTED_LINES_SPEC)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared storage for the lifetime of the application."""
        return cls(create_temp_dir(spark))

    def events(self) -> DataFrame:
        """Return the log's current events in the user_events schema that the reports expect."""
        return self.event_log.current().select(*schemas.USER_EVENTS)

    def table(self, name: str, spec: TableSpec) -> StoredTable:
        """Return an additional table, declared by the job that owns it."""
        return StoredTable(self.root / name, spec)

    def dataset(self, name: str) -> Dataset:
        """Return a dataset for input tables that jobs deliver or derive."""
        return Dataset(self.spark, (self.root / name).path)

    def archive(self) -> MessageArchive:
        """Return the warehouse's message archive, for jobs that publish without a broker."""
        topics_dir = self.root / "topics"
        topics_dir.make_folder()
        return MessageArchive(topics_dir)

    def quarantine(self, name: str) -> StoredTable:
        """Return the dead-letter table of messages rejected by a consumer."""
        return self.table(f"refused_messages/{name}", REJECTED_MESSAGES_SPEC)

    def progress(self, name: str) -> Location:
        """Return the checkpoint location of a stream or feed."""
        return self.root / "progress" / name

    def commit_offsets(self, consumer_group: str, topic: str, offsets: Offsets) -> None:
        """Record consumer offsets for the lag checks. Spark does not commit them to the broker."""
        state_file = self.root / "offsets" / consumer_group
        merged_offsets = self.committed_offsets(consumer_group) | offsets
        state_file.save_state(
            {"topic": topic, "offsets": merged_offsets, "at": utc_now().isoformat()}
        )

    def committed_offsets(self, consumer_group: str) -> dict[int, int]:
        """Return the offset to resume from for each partition the consumer group has read."""
        saved_offsets = (
            (self.root / "offsets" / consumer_group).load_state().get("offsets", {})
        )
        return {int(partition): offset for partition, offset in saved_offsets.items()}

    def offset_commits(self) -> DataFrame:
        """Return the latest commit for each consumer group and partition."""
        offsets_dir = self.root / "offsets"
        states = {
            consumer_group: (offsets_dir / consumer_group).load_state()
            for consumer_group in offsets_dir.names()
        }
        commits = (
            (
                consumer_group,
                state["topic"],
                int(partition),
                offset,
                as_utc(state["at"]),
            )
            for consumer_group, state in states.items()
            for partition, offset in state["offsets"].items()
        )
        columns = schemas.OFFSET_COMMITS
        return create_small_df(
            self.spark, (dict(zip(columns, row)) for row in commits), columns
        )

    def named_tables(self) -> dict[str, StoredTable]:
        """Return the main tables, keyed by the names used in SQL checks."""
        return {
            "users": self.users.latest(),
            "event_log": self.event_log,
            "revenue_hourly": self.revenue_hourly,
            "purchases": self.purchases,
            "check_results": self.check_results,
            **{f"{topic}_mirror": mirror for topic, mirror in self.mirrors.items()},
        }
