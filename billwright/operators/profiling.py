"""Profile a directory tree of invoices before writing templates for it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from billwright.functions import layout, paths
from billwright.functions.text import (
    null_to_empty,
    single_spaced,
    strip,
    stripped_lines,
)
from billwright.operators.documents import join_pages
from billwright.operators.grouping import top_per_key


def file_type_inventory(files: DataFrame) -> DataFrame:
    """Count files per top-level folder and file type, including how many a conversion would skip."""
    is_missed = (paths.file_type() != "unknown") & ~paths.is_scanned()
    return (
        files.groupBy(
            paths.top_folder().alias("top_folder"), paths.file_type().alias("file_type")
        )
        .agg(
            count("*").alias("file_count"),
            count_distinct(paths.file_name()).alias("name_count"),
            count_if(is_missed).alias("missed_count"),
        )
        .withColumn("invoice_folder", paths.is_invoice_folder("top_folder"))
    )


def with_layout_profile(texts: DataFrame) -> DataFrame:
    """Add line and character counts for the stripped ``text``, a preview, and candidate table headings."""
    prepared = texts.withColumns(
        {"text": strip("text"), "candidates": layout.find_heading_candidates("text")}
    )
    return prepared.withColumns(
        {
            "line_count": layout.line_count("text"),
            "char_count": length("text"),
            "preview": layout.format_preview("text"),
            "candidate_count": size("candidates"),
            "header_lines": layout.format_headings("candidates"),
        }
    ).drop("candidates")


def folder_samples(files: DataFrame) -> DataFrame:
    """Count the PDFs directly under each top-level folder and select the first by name as its sample."""
    is_direct_pdf = (paths.file_type() == "pdf") & (
        paths.directory() == paths.top_folder()
    )
    sample = F.min(
        when(is_direct_pdf, struct(paths.file_name().alias("sample_file"), "file_id"))
    )
    return (
        files.where(paths.top_folder() != "")
        .groupBy(paths.top_folder().alias("top_folder"))
        .agg(count_if(is_direct_pdf).alias("pdf_count"), sample.alias("sample"))
        .select("top_folder", "pdf_count", "sample.*")
    )


def profile_samples(samples: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the layout profile of each sample's native text."""
    sample_pages = pages.join(samples, "file_id", "left_semi")
    texts = samples.join(
        join_pages(sample_pages, text=col("native_text")), "file_id", "left"
    )
    profiled = with_layout_profile(texts.withColumn("text", null_to_empty("text")))
    return profiled.select(
        "top_folder",
        "pdf_count",
        "sample_file",
        "line_count",
        "preview",
        "header_lines",
    )


def frequent_headings(documents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each top-level folder's ``top_n`` heading candidates by document count, with their document share."""
    candidates = F.filter(stripped_lines("text"), layout.could_be_heading)
    headings = array_distinct(transform(candidates, single_spaced))
    # Append one null sentinel per document. It ranks first and its count is the folder's document
    # total, which avoids a second scan of the texts.
    lines = explode(array_append(headings, lit(None).cast("string")))
    counts = (
        documents.withColumn("top_folder", paths.top_folder())
        .select("top_folder", lines.alias("header_line"))
        .groupBy("top_folder", "header_line")
        .agg(count("*").alias("file_count"))
    )
    top_headings = top_per_key(
        counts, ["top_folder"], [desc("file_count"), "header_line"], top_n + 1
    )
    document_count = F.max("file_count").over(Window.partitionBy("top_folder"))
    return (
        top_headings.withColumn("share", col("file_count") / document_count)
        .where("place > 1")
        .selectExpr(
            "top_folder", "place - 1 AS place", "header_line", "file_count", "share"
        )
    )
