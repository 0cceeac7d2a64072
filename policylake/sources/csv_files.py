"""Read CSV files as numbered lines so that rejected lines can be traced to their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from policylake.operators.joins import lookup
from policylake.operators.running import row_number, with_running_aggregates
from policylake.storage import snapshot


def read_csv_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read lines from a file, directory or glob into the schemas.CSV_LINES schema.

    Files are numbered from 1 in path order. Large files are read in multiple splits, so line
    numbers are derived from the split's start offset and the row order within the split.
    """
    lines = snapshot(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
        )
    )
    file_ids = with_running_aggregates(
        lines.select("file_path").distinct(), [], ["file_path"], file_id=row_number()
    )
    numbered_lines = with_running_aggregates(
        lines,
        ["file_path"],
        ["split_start", "read_order"],
        stored=True,
        line_no=row_number(),
    )
    return lookup(numbered_lines, file_ids, ["file_path"], "inner").select(
        "file_id", "line_no", lit(feed).alias("feed"), "line_text"
    )
