"""Kafka broker checks: consumer lag and the top-level fields of the latest messages."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
)

from policylake.functions.json_fields import field_names_sql
from policylake.functions.times import epoch_micros
from policylake.operators.running import row_number, with_running_aggregates
from policylake.plans.offsets import (
    CONSUMER_PARTITION_KEY,
    get_end_offsets,
    get_committed_offsets,
)
from policylake.schemas import MESSAGE_KEY, MESSAGE_POSITION
from policylake.storage import snapshot

CONSUMER_LAG = "kafka_lag"
MESSAGE_SHAPE = "kafka_message_shape"

DEFAULT_SAMPLE_SIZE = 20
MAX_EXAMPLES = 3
MAX_RANKED_MESSAGES = 100_000

# Given N per topic, returns at least the last N messages of each partition, like MessageLog.ends.
TopicTailReader = Callable[[Mapping[str, int]], DataFrame]


def get_topic_sample_sizes(checks: DataFrame) -> dict[str, int]:
    """Return the number of messages that the lag and shape checks need from each topic."""
    size_sql = f"if(check_type = '{MESSAGE_SHAPE}', nvl(sample_size, {DEFAULT_SAMPLE_SIZE}), 1)"
    broker_checks = checks.filter(col("check_type").isin(CONSUMER_LAG, MESSAGE_SHAPE))
    by_topic = broker_checks.filter("topic IS NOT NULL").groupBy("topic")
    return dict(by_topic.agg(expr(f"greatest(max({size_sql}), 1)")).collect())


def run_lag_checks(
    checks: DataFrame, read_tail: TopicTailReader, commits: DataFrame
) -> DataFrame:
    """Run the consumer lag checks. A check without a consumer group only reports topic volume."""
    checks = checks.filter(col("check_type") == CONSUMER_LAG)
    messages = read_tail(get_topic_sample_sizes(checks))
    checks = checks.selectExpr(
        "check_name", "topic", "nullif(consumer_group, '') AS consumer_group", "max_lag"
    )
    partition_lag = col("high_offset") - coalesce("committed_offset", lit(0))
    return (
        checks.join(get_end_offsets(messages), "topic", "left")
        .join(get_committed_offsets(commits), list(CONSUMER_PARTITION_KEY), "left")
        .groupBy(*checks.columns)
        .agg(F.sum(partition_lag).alias("lag"))
        .selectExpr(
            "check_name",
            "if(topic IS NULL, NULL, coalesce(lag, 0)) AS check_value",
            """CASE WHEN topic IS NULL THEN 'error' WHEN lag IS NULL THEN 'warn'
                WHEN consumer_group IS NOT NULL AND lag > max_lag THEN 'fail'
                ELSE 'pass' END AS status""",
            """CASE WHEN topic IS NULL THEN 'no topic' WHEN lag IS NULL THEN 'no messages'
                ELSE string(lag) || ' offsets ' || if(consumer_group IS NULL, 'in all', 'behind')
                END AS message""",
        )
    )


def get_latest_messages(
    messages: DataFrame, sample_sizes: Mapping[str, int]
) -> DataFrame:
    """Return the latest N messages per topic, ranked by `newest_no`, in a single scan."""
    max_sample_size = max(sample_sizes.values(), default=1)
    if max_sample_size <= MAX_RANKED_MESSAGES:
        # For rank limits up to this threshold, each task keeps only its top N before the shuffle.
        conf = messages.sparkSession.conf
        key = "spark.sql.optimizer.windowGroupLimitThreshold"
        conf.set(key, max(int(conf.get(key)), MAX_RANKED_MESSAGES))
        newest_first = Window.partitionBy("topic").orderBy(*map(desc, MESSAGE_POSITION))
        ranked = messages.withColumn("newest_no", F.row_number().over(newest_first))
    else:
        age = struct(
            -epoch_micros("record_time"), expr("~partition_id"), expr("~msg_offset")
        )
        with_age = messages.withColumn("age", age)
        ranked = with_running_aggregates(
            with_age, ["topic"], ["age"], newest_no=row_number()
        ).drop("age")
    limits = create_map(
        *(lit(value) for entry in sample_sizes.items() for value in entry)
    )
    ranked = ranked.filter(col("newest_no") <= max_sample_size)
    return ranked.filter(
        col("newest_no") <= limits.cast("map<string, int>")[col("topic")]
    )


def run_shape_checks(checks: DataFrame, read_tail: TopicTailReader) -> DataFrame:
    """Run the checks that validate the top-level fields of a topic's latest messages."""
    checks = checks.filter(col("check_type") == MESSAGE_SHAPE)
    sample_sizes = get_topic_sample_sizes(checks)
    checks = checks.selectExpr(
        "check_name",
        "topic",
        f"coalesce(sample_size, {DEFAULT_SAMPLE_SIZE}) AS sample_size",
        "array_compact(coalesce(required_fields, array())) AS required",
        "forbid_extra IS TRUE AS forbid_extra",
    )
    latest = get_latest_messages(read_tail(sample_sizes), sample_sizes)
    latest = snapshot(
        latest.selectExpr(*MESSAGE_KEY, "newest_no", f"{field_names_sql()} AS found")
    )
    is_invalid = """found IS NULL OR size(array_except(required, found)) > 0
        OR (forbid_extra AND size(array_except(found, required)) > 0)"""
    samples = (
        latest.join(checks, "topic")
        .filter("newest_no <= sample_size")
        .withColumn("is_bad", expr(is_invalid))
    )
    counts = samples.groupBy("check_name").agg(
        count("*").alias("seen"), count_if("is_bad").alias("bad")
    )
    # Filtering on the rank lets each task keep only its top N rows before the shuffle.
    rank = F.row_number().over(Window.partitionBy("check_name").orderBy("newest_no"))
    position = format_string("%s:%s", "partition_id", "msg_offset").alias("place")
    examples = (
        samples.filter("is_bad")
        .withColumn("rank", rank)
        .filter(col("rank") <= MAX_EXAMPLES)
        .groupBy("check_name")
        .agg(
            sort_array(collect_list(struct("rank", position)))["place"].alias("places")
        )
    )
    return (
        checks.join(counts, "check_name", "left")
        .join(examples, "check_name", "left")
        .fillna(0, ["seen", "bad"])
        .selectExpr(
            "check_name",
            "if(topic IS NULL, NULL, seen) AS sampled",
            "if(topic IS NULL, NULL, bad) AS check_value",
            """CASE WHEN topic IS NULL THEN 'error' WHEN seen = 0 THEN 'warn'
                WHEN bad > 0 THEN 'fail' ELSE 'pass' END AS status""",
            "if(topic IS NULL, NULL, concat_ws(',', places)) AS examples",
            """if(topic IS NULL, 'no topic',
                concat_ws(' ', format_string('%s of %s messages are bad', bad, seen), places)
            ) AS message""",
        )
    )
