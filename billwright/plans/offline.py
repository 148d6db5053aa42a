"""Offline extraction job that exchanges request and result files instead of calling the model directly."""

from pyspark.sql import DataFrame, SparkSession

from billwright.errors import InputError, JobError
from billwright.operators import changes, conversion, documents, extraction, offline
from billwright.operators.parts import SplitRules
from billwright.operators.requests import ReplyLimits
from billwright.plans.requests import write_extraction
from billwright.schemas import to_ddl
from billwright.sources.outputs import output_location, publish
from billwright.sources.storage import Location, empty_table, materialize
from billwright.sources.tables import Tables

BATCH = "batch.jsonl"
_PROGRESS = "batch_progress"
_PART_KEY = ["file_id", "part_no"]


def _read_results(spark: SparkSession, results: str | None) -> DataFrame:
    if results is None:
        return empty_table(spark, offline.RESULTS_SCHEMA)
    if not Location(spark, results).exists():
        raise InputError(f"The results were not found at {results}.")
    return Location(spark, results).read("json", offline.RESULTS_SCHEMA)


def _texts_to_request(tables: Tables, ask_all: bool) -> DataFrame:
    files = tables.read("invoice_files")
    if not ask_all:
        usable_replies = conversion.get_reply_statuses(
            tables.read("csv_replies")
        ).where("status = 'ok'")
        files = changes.exclude_files(
            files, materialize(usable_replies.select("file_id"))
        )
    return documents.assemble_texts(files, tables.read("page_reads"))


def exchange_request_batches(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    results: str | None = None,
    attempts: int = 3,
    limits: ReplyLimits = ReplyLimits(),
    split: SplitRules = SplitRules(),
    ask_all: bool = False,
) -> DataFrame:
    """Ingest a batch service's results, publish the completed invoices and write the next request batch.

    ``batch.jsonl`` holds one request per part of each text with no usable reply, or of every text if ``ask_all`` is
    set. ``results`` points to JSON Lines records with a ``request_id`` and either ``text`` and ``cut``, or ``error``.
    Rerun with the same ``output`` until the batch is empty: truncated replies are continued, and failed, unusable and
    unanswered requests are retried. After ``attempts`` failures, a request is retried only if the limit is raised.

    A file is written to ``csv_replies`` only when all its parts are complete. Stale results (the text has changed)
    and already ingested results are only listed in ``unused_results``. Writes and returns ``batch_report``, with
    each file's ``status`` ('complete', 'waiting' or 'failed'), its part, call and line counts, and its ``error``.
    """
    if attempts < 1:
        raise JobError("A request must be allowed at least one attempt.")
    tables = Tables(spark, source)
    output_tables = Tables(spark, output_location(spark, output).path)
    batch_results = _read_results(spark, results)
    previous_progress = (
        output_tables.stored(_PROGRESS)
        if output_tables.find(_PROGRESS)
        else empty_table(spark, to_ddl(offline.PROGRESS_FIELDS))
    )
    settings = tables.supplier_settings()
    parts, payloads = extraction.in_parts(
        _texts_to_request(tables, ask_all), settings, limits, split
    )
    requests = offline.with_progress(payloads, previous_progress)
    # Prompt instructions dominate request size, so joins carry the request digest instead of the messages.
    # Messages are rebuilt only for the requests in the next batch.
    request_state = requests.select(*offline.PROGRESS_FIELDS, "max_tokens")
    request_state = request_state if results is None else materialize(request_state)
    updated_state = (
        request_state
        if results is None
        else offline.apply_results("csv", request_state, batch_results)
    )
    with publish(spark, output_tables.folder.path) as version:
        progress = version.write_table(
            _PROGRESS, updated_state.select(*offline.PROGRESS_FIELDS)
        )
        version.write_table(
            "unused_results",
            offline.find_unmatched_results(batch_results, request_state),
        )
        if results is not None or output_tables.find(_PROGRESS):
            pending = materialize(offline.filter_pending_requests(progress, attempts))
            state_columns = pending.drop(*_PART_KEY).columns
            requests = extraction.part_payloads(
                parts.join(pending, _PART_KEY), settings, limits, *state_columns
            )
        version.write_json_lines(BATCH, offline.build_next_batch(requests, attempts))
        statuses = materialize(offline.get_file_statuses(progress, attempts))
        replies = offline.get_completed_replies(progress, statuses)
        if not statuses.where("status = 'complete'").isEmpty():
            extracted = extraction.join_parts(
                replies, changes.filter_by_files(parts, replies)
            )
            write_extraction(version, tables, extracted)
            replies = extracted.answers
        return version.write_table(
            "batch_report", offline.with_line_counts(statuses, replies)
        )
