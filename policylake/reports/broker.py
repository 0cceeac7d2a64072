"""Broker log reports: offset gaps, consumer lag, partition skew, ordering and payload quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from policylake.functions.json_fields import field_names_sql
from policylake.functions.money import sum_amount
from policylake.functions.times import (
    HOUR,
    day_of,
    floor_div,
    floor_time,
    seconds,
    seconds_between,
)
from policylake.operators.joins import lookup
from policylake.operators.running import (
    previous_non_null,
    row_number,
    with_running_aggregates,
    running_max,
)
from policylake.operators.sizes import repartition_if_small
from policylake.plans.messages import (
    TOPIC_FIELDS,
    validate_messages,
    get_purchase_messages,
    get_valid_messages,
)
from policylake.plans.offsets import PARTITION_KEY, CONSUMER_PARTITION_KEY
from policylake.plans.orders import union_tables
from policylake.plans.revenue import get_purchase_window
from policylake.schemas import EVENT_TOPIC, MESSAGE_KEY, ORDER_TABLES
from policylake.storage import snapshot

OFFSETS_PER_WINDOW = 16_384
BLOCK_MESSAGES = 1000
MAX_INVALID_PER_BLOCK = 1
BATCH_SECONDS = 10
VALIDITY_SAMPLE_SIZE = 5000


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition.

    A first pass over fixed-size offset buckets drops messages that have both adjacent offsets.
    """
    offset_bucket = floor_div("msg_offset", OFFSETS_PER_WINDOW)
    bucket_window = Window.partitionBy(offset_bucket, *PARTITION_KEY).orderBy(
        "msg_offset"
    )
    offset = col("msg_offset")
    boundaries = messages.select(
        *MESSAGE_KEY,
        "record_time",
        offset.eqNullSafe(lag(offset).over(bucket_window) + 1).alias("has_lower"),
        offset.eqNullSafe(lead(offset).over(bucket_window) - 1).alias("has_higher"),
    ).filter("NOT (has_lower AND has_higher)")
    previous_message = previous_non_null(struct("msg_offset", "record_time"))
    return (
        with_running_aggregates(
            boundaries, PARTITION_KEY, ["msg_offset"], before=previous_message
        )
        .filter("NOT has_lower AND msg_offset > before.msg_offset + 1")
        .selectExpr(
            *PARTITION_KEY,
            "before.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - first_missing AS missing_count",
            "before.record_time AS time_before",
            "record_time AS time_after",
        )
    )


def compute_lag_at_commits(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each consumer group's lag behind the partition's end offset at every commit."""
    commit_offsets = commits.groupBy(*CONSUMER_PARTITION_KEY, "committed_at").agg(
        greatest(F.max("committed_offset"), lit(0)).alias("read_position")
    )
    positions = with_running_aggregates(
        commit_offsets,
        CONSUMER_PARTITION_KEY,
        ["committed_at"],
        before=previous_non_null(col("read_position")),
    )
    produced_offsets = messages.select(
        *MESSAGE_KEY, col("record_time").alias("committed_at")
    )
    # Messages have a null consumer group, so they sort before commits with the same timestamp.
    timeline = with_running_aggregates(
        union_tables([positions, produced_offsets]),
        PARTITION_KEY,
        ["committed_at", "consumer_group", "msg_offset"],
        last_offset=running_max(col("msg_offset")),
    )
    return timeline.filter("consumer_group IS NOT NULL").selectExpr(
        *CONSUMER_PARTITION_KEY,
        "committed_at",
        "read_position",
        "coalesce(last_offset + 1, 0) AS high_offset",
        "high_offset - read_position AS offset_lag",
        "coalesce(read_position < before, false) AS rewound",
    )


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Compute each partition's size relative to its topic's mean, and its most frequent key."""
    key_stats = messages.groupBy(*PARTITION_KEY, "msg_key").agg(
        count("*").alias("sent"), sum_amount(octet_length("payload")).alias("bytes")
    )
    has_key = col("msg_key").isNotNull()
    top_key = F.min(
        when(has_key, struct((-col("sent")).alias("minus_sent"), "msg_key"))
    )
    partition_stats = key_stats.groupBy(*PARTITION_KEY).agg(
        F.sum("sent").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        sum_amount("sent", ~has_key).alias("null_keys"),
        count("msg_key").alias("distinct_keys"),
        top_key["msg_key"].alias("top_key"),
        coalesce(-top_key["minus_sent"], lit(0)).alias("top_key_messages"),
    )
    topic_mean = avg("messages").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("load_ratio", col("messages") / topic_mean)


def find_out_of_order_events(messages: DataFrame) -> DataFrame:
    """Return event messages that follow a newer event for the same user and partition."""
    events = get_valid_messages(messages, EVENT_TOPIC).select(
        "partition_id", "msg_offset", "user_id", "event_type", "event_time"
    )
    max_prior_time = running_max(col("event_time"), includes_row=False)
    return (
        with_running_aggregates(
            events,
            ["partition_id", "user_id"],
            ["msg_offset"],
            latest_before=max_prior_time,
        )
        .filter("event_time < latest_before")
        .withColumn("seconds_behind", seconds_between("event_time", "latest_before"))
    )


def find_late_purchases(
    messages: DataFrame,
    batch_seconds: int = BATCH_SECONDS,
    lateness_seconds: int = HOUR,
) -> DataFrame:
    """Return purchases a streaming rollup with this batch interval and lateness would drop."""
    batch = floor_time("record_time", batch_seconds).alias("batch")
    purchases = snapshot(
        get_purchase_messages(messages).select(
            batch,
            "partition_id",
            "msg_offset",
            "user_id",
            "event_time",
            "premium_amount",
        )
    )
    batches = purchases.groupBy("batch").agg(F.max("event_time").alias("newest"))
    watermark = running_max(
        col("newest") - seconds(lateness_seconds), includes_row=False
    )
    return (
        lookup(
            purchases,
            with_running_aggregates(batches, [], ["batch"], horizon=watermark),
            ["batch"],
        )
        .select(
            "partition_id",
            "msg_offset",
            "user_id",
            "event_time",
            get_purchase_window(),
            "horizon",
            seconds_between("event_time", "horizon").alias("seconds_behind"),
            "premium_amount",
        )
        .filter(col("window_start") + seconds(HOUR) <= col("horizon"))
    )


def evaluate_block_error_budget(
    messages: DataFrame,
    block_size: int = BLOCK_MESSAGES,
    error_budget: int = MAX_INVALID_PER_BLOCK,
) -> DataFrame:
    """Split the order topics into blocks and check each block against the error budget.

    `reached` marks the blocks a consumer would read if it stopped at the first over-budget block.
    """
    is_invalid = col("reason").isNotNull().alias("is_broken")
    validated = validate_messages(messages, ORDER_TABLES).select(
        *MESSAGE_KEY, is_invalid
    )
    blocks = (
        with_running_aggregates(
            validated, PARTITION_KEY, ["msg_offset"], message_no=row_number()
        )
        .groupBy(
            *PARTITION_KEY, expr(f"(message_no - 1) div {block_size:d} + 1 AS block_no")
        )
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("messages"),
            count_if("is_broken").alias("broken"),
        )
        .withColumn("over_budget", col("broken") > error_budget)
    )
    halted = running_max(col("over_budget"), includes_row=False)
    return with_running_aggregates(
        blocks, PARTITION_KEY, ["block_no"], halted=halted
    ).selectExpr(*blocks.columns, "halted IS NOT TRUE AS reached")


def profile_daily_fields(messages: DataFrame) -> DataFrame:
    """Compute the share of JSON objects containing each top-level field, per topic and day."""
    group_keys = ["topic", "record_day"]
    # Pre-aggregate by field list so that only a few rows per day need to be exploded.
    field_lists = repartition_if_small(messages, "msg_offset").select(
        "topic",
        day_of("record_time").alias("record_day"),
        expr(field_names_sql()).alias("names"),
    )
    field_list_counts = snapshot(
        field_lists.groupBy(*group_keys, "names").count()
    ).filter("names IS NOT NULL")
    object_counts = field_list_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("objects")
    )
    field_counts = (
        field_list_counts.select(
            *group_keys, "count", explode("names").alias("field_name")
        )
        .groupBy(*group_keys, "field_name")
        .agg(F.sum("count").alias("messages"))
    )
    is_declared = lit(False)
    for topic, declared_fields in TOPIC_FIELDS.items():
        field_names = [field.name for field in declared_fields]
        is_declared |= (col("topic") == topic) & col("field_name").isin(field_names)
    return lookup(field_counts, object_counts, group_keys).select(
        *field_counts.columns,
        (col("messages") / col("objects")).alias("field_share"),
        is_declared.alias("declared"),
    )


def estimate_invalid_shares(
    messages: DataFrame, sample_size: int = VALIDITY_SAMPLE_SIZE
) -> DataFrame:
    """Estimate each topic's share of invalid messages from a fixed-size uniform sample.

    Uses bottom-k sampling on the hash of topic, partition and offset. A conservative hash threshold
    limits the sort to about twice the sample size, and only sampled messages are decoded.
    """
    known_topic_messages = messages.filter(col("topic").isin(*TOPIC_FIELDS))
    # Safe to broadcast: one row for each of the six topics.
    topic_counts = broadcast(
        known_topic_messages.groupBy("topic").agg(count("*").alias("messages"))
    )
    candidates = (
        known_topic_messages.join(topic_counts, "topic")
        .withColumn("draw", xxhash64(*MESSAGE_KEY))
        .filter(
            col("draw") / 2.0**64 + 0.5 <= (2 * sample_size + 200) / col("messages")
        )
    )
    sample = with_running_aggregates(
        candidates,
        ["topic"],
        ["draw", "partition_id", "msg_offset"],
        draw_no=row_number(),
    ).filter(col("draw_no") <= sample_size)
    return (
        validate_messages(sample, TOPIC_FIELDS)
        .groupBy("topic")
        .agg(count("*").alias("sampled"), count("reason").alias("invalid"))
        .join(topic_counts, "topic")
        .selectExpr(
            "topic", "messages", "sampled", "invalid / sampled AS invalid_share"
        )
    )
