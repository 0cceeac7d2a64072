"""Log end offsets and committed consumer group offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from policylake.operators.versions import latest_by_key
from policylake.sources.broker import Offsets

PARTITION_KEY = ("topic", "partition_id")
CONSUMER_PARTITION_KEY = ("consumer_group", *PARTITION_KEY)


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset, which is the offset of its next message."""
    return messages.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("high_offset")
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit for each consumer group and partition."""
    return latest_by_key(
        commits, CONSUMER_PARTITION_KEY, ["committed_at", "committed_offset"]
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the offsets of the latest commits, excluding null and negative offsets."""
    return (
        get_latest_commits(commits)
        .filter("committed_offset >= 0")
        .select(*CONSUMER_PARTITION_KEY, "committed_offset")
    )


def committed_offsets(commits: DataFrame, consumer_group: str, topic: str) -> Offsets:
    """Collect the offsets at which a consumer group resumes a topic, per committed partition."""
    group_commits = commits.filter(
        (col("consumer_group") == consumer_group) & (col("topic") == topic)
    )
    return {
        row.partition_id: row.committed_offset
        for row in get_committed_offsets(group_commits).collect()
    }
