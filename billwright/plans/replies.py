"""Jobs that validate and parse each file's current reply: the latest one, excluding failed calls."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import conversion, csv_replies, documents, json_replies
from billwright.operators.replies import get_latest_replies, with_current_reply
from billwright.operators.suppliers import classify_by_name
from billwright.sources.outputs import publish, publish_table
from billwright.sources.tables import Tables


def _parsed_csv_with_supplier(tables: Tables) -> DataFrame:
    files = classify_by_name(tables.read("invoice_files"), tables.supplier_rules())
    return csv_replies.parse(
        with_current_reply(files.drop("rule_id"), tables.read("csv_replies"))
    )


def _parsed_json(spark: SparkSession, source: str) -> DataFrame:
    return json_replies.parse(
        get_latest_replies(Tables(spark, source).read("json_replies"))
    )


def csv_reply_status(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each file's CSV reply and report the failure reason, if any.

    Failed replies are retained with their raw text in the ``replies/verdict=failed`` partition.
    """
    validated = conversion.get_reply_statuses(
        Tables(spark, source).read("csv_replies")
    ).selectExpr(
        "* EXCEPT (reply)",
        "if(status = 'ok', NULL, reply) AS reply",
        "if(status = 'ok', 'usable', 'failed') AS verdict",
    )
    with publish(spark, output) as version:
        return version.write_split(
            "replies", validated, "verdict", ["usable", "failed"]
        ).drop("reply", "verdict")


def csv_reply_cells(spark: SparkSession, source: str) -> DataFrame:
    """Parse each usable CSV reply using its own header and explode it into one row per cell."""
    return csv_replies.explode_cells(
        csv_replies.parse(get_latest_replies(Tables(spark, source).read("csv_replies")))
    )


def map_supplier_headings(spark: SparkSession, source: str) -> DataFrame:
    """Recover values from replies that use the supplier's own headings instead of canonical column names."""
    tables = Tables(spark, source)
    return csv_replies.map_headings(
        _parsed_csv_with_supplier(tables), tables.heading_maps()
    )


def reply_column_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure schema drift per supplier by counting missing and unexpected columns in model replies."""
    tables = Tables(spark, source)
    return csv_replies.compute_column_drift(
        _parsed_csv_with_supplier(tables), tables.supplier_templates()
    )


def json_reply_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Validate each file's JSON reply and extract its invoice header. Values of the wrong type become null."""
    return json_replies.extract_headers(_parsed_json(spark, source))


def json_reply_items(spark: SparkSession, source: str) -> DataFrame:
    """Flatten JSON reply items into lines, filling missing keys from the parent invoice."""
    return json_replies.items(_parsed_json(spark, source))


def json_key_census(spark: SparkSession, source: str) -> DataFrame:
    """Count the keys and value types across all JSON replies to help define a common schema."""
    return json_replies.profile_keys(_parsed_json(spark, source))


def extract_image_invoices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build nested invoices from transcribed images, keeping the transcript when the reply is unusable."""
    tables = Tables(spark, source)
    images = documents.filter_non_empty_images(tables.read("invoice_files"))
    transcripts = documents.image_transcripts(images, tables.read("page_reads")).select(
        "file_id", "text"
    )
    transcripts_with_reply = with_current_reply(
        transcripts, tables.read("json_replies"), "left"
    )
    return publish_table(
        json_replies.build_nested_invoices(json_replies.parse(transcripts_with_reply)),
        output,
        "invoices",
    )
