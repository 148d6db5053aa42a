"""Assemble one text per document from files and page-level extraction results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from billwright.functions import paths
from billwright.functions.text import not_blank, strip
from billwright.operators.grouping import (
    with_pushdown_barrier,
    deduplicate_by_key,
    first_per_key,
    join_aggregate,
    number_rows,
)
from billwright.sources.storage import materialize

LOW_CONFIDENCE = 0.7
LOW_CONFIDENCE_RATIO = 0.25


def filter_by_file_type(files: DataFrame, *file_types: str) -> DataFrame:
    """Return files whose extension (case-insensitive) maps to one of the given types."""
    return files.where(paths.file_type().isin(*file_types))


def filter_non_empty_images(files: DataFrame) -> DataFrame:
    """Return image files with non-empty content."""
    return filter_by_file_type(files, "image").where("length(content) > 0")


def join_pages(pages: DataFrame, **page_texts: Column) -> DataFrame:
    """Concatenate each text column per file in page order, deduplicating pages and treating null as ''."""
    page = struct("page_no", *[text.alias(name) for name, text in page_texts.items()])
    sorted_pages = pages.groupBy("file_id").agg(
        sort_array(collect_set(page)).alias("pages")
    )
    return sorted_pages.selectExpr(
        "file_id", *[f"array_join(pages.{name}, '') AS {name}" for name in page_texts]
    )


def _pdf_texts(files: DataFrame, pages: DataFrame) -> DataFrame:
    # A single page with text from a higher-priority source rules out lower-priority sources for
    # the whole file, so that page's fallback texts are nulled out to reduce the shuffle.
    no_native = ~not_blank("native_text")
    no_backup = ~not_blank("backup_text")
    candidate_texts = join_pages(
        pages.where(
            "native_text IS NOT NULL OR backup_text IS NOT NULL OR ocr_lines IS NOT NULL"
        ),
        native=col("native_text"),
        backup=when(no_native, col("backup_text")),
        ocr=when(
            no_native & no_backup,
            concat(array_join("ocr_lines.text", "\n"), lit("\n\n")),
        ),
    )
    source = (
        when(not_blank("native"), "native")
        .when(not_blank("backup"), "backup")
        .otherwise("ocr")
    )
    text = "CASE source WHEN 'native' THEN native WHEN 'backup' THEN backup ELSE ocr END AS text"
    selected = with_pushdown_barrier(
        candidate_texts.withColumn("source", source).selectExpr(
            "file_id", "source", text
        )
    )
    return (
        filter_by_file_type(files, "pdf")
        .drop("text")
        .join(selected.where("text != ''").hint("merge"), "file_id")
    )


def image_transcripts(images: DataFrame, pages: DataFrame) -> DataFrame:
    """Return images whose first page has a transcript, with the stripped transcript as ``text``."""
    first_pages = first_per_key(pages, ["file_id"], ["page_no"]).where(
        not_blank("vision_text")
    )
    transcripts = first_pages.select("file_id", strip("vision_text").alias("text"))
    return images.drop("text").join(transcripts.hint("merge"), "file_id")


def assemble_texts(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``file_id``, ``path``, ``supplier_hint``, ``source`` and ``text`` for each file with text.

    Text files use their content and images use their transcript. PDFs use the native text of all
    pages, falling back to the backup reader's text if that is blank, and then to the OCR lines.
    """
    columns = ["file_id", "path", "supplier_hint", "source", "text"]
    text_files = (
        filter_by_file_type(files, "text")
        .where("text != ''")
        .withColumn("source", lit("text"))
    )
    images = image_transcripts(filter_by_file_type(files, "image"), pages).withColumn(
        "source", lit("vision")
    )
    return (
        text_files.select(columns)
        .union(images.select(columns))
        .union(_pdf_texts(files, pages).select(columns))
    )


def flag_files_with_text(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``file_id``, ``path`` and ``has_text``, which is true if ``assemble_texts`` includes the file.

    Shuffles only boolean flags, not the text itself.
    """
    has_pdf_text = (
        not_blank("native_text") | not_blank("backup_text") | isnotnull("ocr_lines")
    )
    extraction_flags = pages.groupBy("file_id").agg(
        F.max(has_pdf_text).alias("pdf"),
        min_by(not_blank("vision_text"), "page_no").alias("image"),
    )
    file_flags = files.select(
        "file_id", "path", paths.file_type().alias("kind"), expr("text != '' AS plain")
    )
    return file_flags.join(extraction_flags, "file_id", "left").selectExpr(
        "file_id",
        "path",
        "CASE kind WHEN 'text' THEN plain WHEN 'image' THEN image WHEN 'pdf' THEN pdf END IS TRUE AS has_text",
    )


def files_with_text(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``path`` for the files that ``assemble_texts`` includes."""
    return flag_files_with_text(files, pages).where("has_text").drop("has_text")


def pages_to_reread(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Find PDF pages that contribute no text to their file ('blank') or have low OCR confidence ('unsure')."""
    recognized_lines = F.filter("ocr_lines", lambda line: not_blank(line["text"]))
    low_confidence_lines = F.filter(
        recognized_lines, lambda line: line["confidence"] < LOW_CONFIDENCE
    )
    page_stats = pages.select(
        "file_id",
        "page_no",
        not_blank("native_text").alias("native"),
        not_blank("backup_text").alias("backup"),
        coalesce(array_size(recognized_lines), lit(0)).alias("recognized"),
        array_size(low_confidence_lines).alias("doubtful"),
    )
    source = expr(
        "CASE WHEN max(native) THEN 'native' WHEN max(backup) THEN 'backup' ELSE 'ocr' END AS source"
    )
    sources = (
        page_stats.groupBy("file_id")
        .agg(source)
        .join(filter_by_file_type(files, "pdf"), "file_id", "left_semi")
    )
    has_text = expr(
        "CASE source WHEN 'native' THEN native WHEN 'backup' THEN backup ELSE recognized > 0 END"
    )
    is_low_confidence = expr(
        f"source = 'ocr' AND doubtful >= {LOW_CONFIDENCE_RATIO} * recognized"
    )
    problem = when(~has_text, "blank").when(is_low_confidence, "unsure")
    classified = join_aggregate(page_stats.distinct(), sources, ["file_id"]).withColumn(
        "problem", problem
    )
    return classified.where("problem IS NOT NULL").select(
        "file_id", "page_no", "source", "problem"
    )


def collect_scan_transcripts(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the non-blank transcripts of images and PDF pages, numbered per directory name.

    If several directories with transcripts share a name, keep the one whose path sorts last.
    """
    scans = filter_by_file_type(files, "image", "pdf").select(
        "file_id",
        (paths.file_type() == "pdf").alias("is_pdf"),
        paths.directory().alias("directory"),
        paths.dir_name().alias("dir_name"),
        paths.file_name().alias("file_name"),
    )
    has_transcript = not_blank("vision_text")
    file_stats = pages.groupBy("file_id").agg(
        F.min("page_no").alias("first_page"),
        F.max(has_transcript).alias("any_transcribed"),
        min_by(has_transcript, "page_no").alias("first_transcribed"),
    )
    transcribed = materialize(
        scans.join(file_stats, "file_id").where(
            "if(is_pdf, any_transcribed, first_transcribed)"
        )
    )
    selected_dirs = transcribed.groupBy("dir_name").agg(
        F.max("directory").alias("directory")
    )
    contents = (
        deduplicate_by_key(pages.where(has_transcript), ["file_id", "page_no"])
        .join(
            transcribed.join(selected_dirs, ["dir_name", "directory"], "left_semi"),
            "file_id",
        )
        .where("is_pdf OR page_no = first_page")
        .select(
            "dir_name",
            "file_name",
            "file_id",
            "page_no",
            strip("vision_text").alias("content"),
        )
    )
    numbered = number_rows(
        contents, ["dir_name"], ["file_name", "page_no", "file_id"], "content_index"
    )
    return numbered.select("dir_name", "content_index", "file_id", "page_no", "content")
