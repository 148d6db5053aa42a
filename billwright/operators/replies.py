"""Select each file's current reply from the model call log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, desc, isnull, max_by, struct

from billwright.operators.grouping import first_per_key


def get_latest_replies(calls: DataFrame) -> DataFrame:
    """Return the latest non-null reply per file. ``reply_id`` and ``reply`` are null if all calls failed."""
    priority_order = [isnull("reply"), desc("replied_at"), desc("reply_id")]
    return first_per_key(calls, ["file_id"], priority_order).selectExpr(
        "file_id", "if(reply IS NULL, NULL, reply_id) AS reply_id", "reply"
    )


def with_current_reply(
    files: DataFrame, calls: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each file to its current ``reply``.

    Replies compress so well that the planner would underestimate their size and broadcast them. They
    are already partitioned and sorted by file, so a sort-merge join adds no shuffle or sort on that side.
    """
    return files.join(
        get_latest_replies(calls).select("file_id", "reply").hint("merge"),
        "file_id",
        how,
    )


def summarize_calls(calls: DataFrame) -> DataFrame:
    """Return the distinct call count and the latest call's error for each file."""
    return calls.groupBy("file_id").agg(
        count_distinct("reply_id").cast("int").alias("attempt_count"),
        max_by("call_error", struct("replied_at", "reply_id")).alias("last_error"),
    )
