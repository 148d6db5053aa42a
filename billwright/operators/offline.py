"""File-based batch inference, for services that accept a batch of requests and respond hours later.

A request ID is a hash covering the request's messages, which include the file's text, and its progress so far.
A result applies only while its ID is current, so stale results for changed files and duplicate submissions have
no effect. Truncated replies are continued in the next batch. Everything is implemented as joins on request IDs;
no rows pass through Python.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    when,
)

from billwright.operators import csv_replies
from billwright.operators.conversation import CONTINUE, CallPolicy
from billwright.operators.grouping import first_per_key
from billwright.operators.model_calls import USABLE_OR_EMPTY, with_verdict

RESULTS_SCHEMA = "request_id string, text string, cut boolean, error string"
# Request state persisted between batches. `outcome` holds the verdict once the reply is complete and usable.
PROGRESS_FIELDS = {
    "file_id": "bigint",
    "part_no": "int",
    "digest": "string",
    "received": "string",
    "outcome": "string",
    "call_count": "int",
    "failure_count": "int",
    "call_error": "string",
    "replied_at": "timestamp",
}


def _request_id() -> Column:
    return expr(
        "sha2(to_json(struct(file_id, part_no, digest, max_tokens, call_count, received)), 256)"
    )


def _retries_exhausted(max_attempts: int) -> Column:
    return isnull("outcome") & (col("failure_count") >= max_attempts)


def with_progress(payloads: DataFrame, progress: DataFrame) -> DataFrame:
    """Join payloads to their saved progress. Progress resets if a payload's messages have changed."""
    hashed = payloads.withColumn("digest", sha2(to_json("messages"), 256))
    joined = hashed.join(
        progress.hint("merge"), ["file_id", "part_no", "digest"], "left"
    )
    return joined.fillna({"received": "", "call_count": 0, "failure_count": 0})


def find_unmatched_results(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``result_count`` per ``request_id`` with no open request. Unparseable results have a null ID."""
    result_counts = results.groupBy("request_id").agg(count("*").alias("result_count"))
    open_ids = requests.where("outcome IS NULL").select(
        _request_id().alias("request_id")
    )
    return result_counts.join(open_ids.hint("merge"), "request_id", "left_anti")


def _failure_reason() -> Column:
    """Return the reason a result cannot be appended to its reply, or null if it can."""
    text = col("result.text")
    truncated = col("result.cut")
    max_length = CallPolicy.longest_answer
    return coalesce(
        "result.error",
        when(isnotnull("result") & text.isNull(), "The result has no text.")
        .when(
            truncated.isNull() & (octet_length(text) >= col("max_tokens")),
            "The answer may have been cut.",
        )
        .when(truncated & (text == ""), "The answer was cut before it got any further.")
        .when(
            truncated & (length("received") + length(text) >= max_length),
            f"No end after {max_length} characters.",
        ),
    )


def apply_results(kind: str, requests: DataFrame, results: DataFrame) -> DataFrame:
    """Update each request with its best result, ranking complete replies first and errors last.

    A failed call resumes from the text received so far; a complete but unusable reply is retried from scratch.
    Only open requests are shuffled, and the ``messages`` column is not required.
    """
    priority_order = [
        isnotnull("error"),
        isnull("text"),
        asc_nulls_last("cut"),
        "text",
        "error",
    ]
    best_results = first_per_key(results, ["request_id"], priority_order)
    result_structs = best_results.selectExpr(
        "request_id", "struct(text, cut, error) AS result"
    )
    open_requests = requests.where("outcome IS NULL").withColumn(
        "request_id", _request_id()
    )
    joined = open_requests.join(result_structs.hint("merge"), "request_id", "left")
    validated = joined.withColumn("fault", _failure_reason())
    accumulated = validated.selectExpr(
        "*", "if(fault IS NULL, received || result.text, NULL) AS grown"
    )
    classified = with_verdict(
        kind, accumulated.selectExpr("*", "if(result.cut, NULL, grown) AS reply")
    )
    is_unusable = f"reply IS NOT NULL AND NOT ({USABLE_OR_EMPTY})"
    return (
        classified.withColumns(
            {
                "received": expr(f"if({is_unusable}, '', coalesce(grown, received))"),
                "outcome": expr(f"if({USABLE_OR_EMPTY}, verdict, outcome)"),
                "call_count": expr("call_count + int(result IS NOT NULL)"),
                "failure_count": expr(
                    f"failure_count + int(fault IS NOT NULL OR {is_unusable})"
                ),
                "call_error": expr(
                    f"if(result IS NULL, call_error, if({is_unusable}, verdict, fault))"
                ),
                "replied_at": expr(
                    "if(result IS NULL, replied_at, current_timestamp())"
                ),
            }
        )
        .select(requests.columns)
        .union(requests.where("outcome IS NOT NULL"))
    )


def filter_pending_requests(requests: DataFrame, max_attempts: int) -> DataFrame:
    """Return requests that have neither completed nor exhausted their retries."""
    return requests.where(isnull("outcome") & ~_retries_exhausted(max_attempts))


def build_next_batch(requests: DataFrame, max_attempts: int) -> DataFrame:
    """Build the chat payload and ``request_id`` for each pending request."""

    def build_message(role: str, content: Column) -> Column:
        return struct(lit(role).alias("role"), content.alias("content"))

    continuation = concat(
        "messages",
        array(
            build_message("assistant", col("received")),
            build_message("user", lit(CONTINUE)),
        ),
    )
    messages = when(col("received") != "", continuation).otherwise(col("messages"))
    pending = filter_pending_requests(requests, max_attempts)
    return pending.select(
        _request_id().alias("request_id"),
        messages.alias("messages"),
        "temperature",
        "max_tokens",
    )


def get_file_statuses(progress: DataFrame, max_attempts: int) -> DataFrame:
    """Return each file's ``status``, ``part_count``, ``call_count`` and the ``error`` of its most-failed part."""
    status = (
        when(bool_or(_retries_exhausted(max_attempts)), "failed")
        .when(bool_or(isnull("outcome")), "waiting")
        .otherwise("complete")
    )
    return progress.groupBy("file_id").agg(
        status.alias("status"),
        expr("int(count(*)) AS part_count"),
        expr("int(sum(call_count)) AS call_count"),
        expr(
            "max_by(call_error, struct(failure_count, part_no)) FILTER (WHERE call_error IS NOT NULL) AS error"
        ),
    )


def get_completed_replies(progress: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the replies for all parts of completed files as call log records."""
    return progress.join(
        statuses.where("status = 'complete'"), "file_id", "left_semi"
    ).selectExpr(
        "shiftrightunsigned(xxhash64(file_id, part_no, digest, replied_at), 1) AS reply_id",
        "file_id",
        "part_no",
        "replied_at",
        "received AS reply",
        "call_error",
        "call_count",
        "outcome AS verdict",
    )


def with_line_counts(statuses: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``line_count``, the number of records in each file's combined reply, or 0 if there is none."""
    counts = csv_replies.filter_usable(csv_replies.parse(replies)).selectExpr(
        "file_id", "size(records) AS line_count"
    )
    return statuses.join(counts, "file_id", "left").fillna({"line_count": 0})
