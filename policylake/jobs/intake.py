"""The first step of every load: decode once, quarantine invalid records, and count rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from policylake.plans.csv_feeds import accepted_lines, decode_lines, refused_lines
from policylake.plans.messages import accepted, refused
from policylake.sources.broker import Offsets
from policylake.sources.tables import StoredTable
from policylake.storage import cached


class MissingInputError(LookupError):
    """Raised when a load has no input."""


@dataclass(frozen=True)
class ValidationResult:
    """The valid rows of a load and its row counts, where accepted + refused == read."""

    rows: DataFrame
    read: int
    refused: int
    # For message loads, the next offset to consume in each partition.
    next_offsets: Offsets = field(default_factory=dict)

    @property
    def accepted(self) -> int:
        return self.read - self.refused


@contextmanager
def screened_messages(
    decoded_df: DataFrame, quarantine: StoredTable
) -> Iterator[ValidationResult]:
    """Quarantine a topic's invalid messages and yield the valid ones with row counts."""
    with cached(decoded_df):
        partition_stats = (
            decoded_df.groupBy("partition_id")
            .agg(
                count("*").alias("read"),
                count("reason").alias("refused"),
                F.max("msg_offset").alias("last_offset"),
            )
            .collect()
        )
        result = ValidationResult(
            accepted(decoded_df),
            read=sum(row.read for row in partition_stats),
            refused=sum(row.refused for row in partition_stats),
            next_offsets={
                row.partition_id: row.last_offset + 1 for row in partition_stats
            },
        )
        if result.refused:
            quarantine.append(refused(decoded_df))
        yield result


@contextmanager
def screened_lines(
    lines_df: DataFrame, feed: str, quarantine: StoredTable
) -> Iterator[ValidationResult]:
    """Quarantine a feed's invalid lines and yield the valid ones with row counts.

    Raises MissingInputError if the feed has no file. A header-only file counts as input.
    """
    if lines_df.filter(col("feed") == feed).isEmpty():
        raise MissingInputError(f"there is no file of feed '{feed}'")
    with cached(decode_lines(lines_df, feed)) as decoded_df:
        read_count, invalid_count = decoded_df.agg(count("*"), count("reason")).first()
        if invalid_count:
            quarantine.append(refused_lines(decoded_df))
        yield ValidationResult(accepted_lines(decoded_df), read_count, invalid_count)
