"""Jobs that assemble and profile the text of invoice files."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import documents, profiling
from billwright.sources.outputs import publish_table
from billwright.sources.storage import materialize
from billwright.sources.tables import Tables


def file_type_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Count files by top-level folder and type, and report how many a conversion would silently skip."""
    return profiling.file_type_inventory(Tables(spark, source).read("invoice_files"))


def assemble_document_text(spark: SparkSession, source: str) -> DataFrame:
    """Assemble one text per file. PDFs fall back from native text to a secondary reader, then to OCR."""
    tables = Tables(spark, source)
    texts = documents.assemble_texts(
        tables.read("invoice_files"), tables.read("page_reads")
    )
    return texts.select("file_id", "source", "text")


def pages_to_reread(spark: SparkSession, source: str) -> DataFrame:
    """List the PDF pages that are missing from the assembled text or have poor OCR quality."""
    tables = Tables(spark, source)
    return documents.pages_to_reread(
        tables.read("invoice_files"), tables.read("page_reads")
    )


def collect_scan_texts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Collect image and PDF page transcripts into one numbered list per directory name.

    Each file in ``contents`` is sorted by ``dir_name`` to enable data skipping when filtering on that column.
    """
    tables = Tables(spark, source)
    transcripts = documents.collect_scan_transcripts(
        tables.read("invoice_files"), tables.read("page_reads")
    )
    return publish_table(
        transcripts.sortWithinPartitions("dir_name", "content_index"),
        output,
        "contents",
    )


def analyze_folder_formats(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the PDFs in each top-level folder and profile one sample, including its candidate heading lines.

    Top-level folders that do not directly contain a PDF are listed in ``folders_without_pdf``.
    """
    tables = Tables(spark, source)
    folders = materialize(profiling.folder_samples(tables.read("invoice_files")))
    publish_table(
        folders.where("pdf_count = 0").select("top_folder"),
        output,
        "folders_without_pdf",
    )
    return profiling.profile_samples(
        folders.where("pdf_count > 0"), tables.read("page_reads")
    )


def text_layout_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each invoice text, returning its size, a preview and candidate table headings."""
    return profiling.with_layout_profile(Tables(spark, source).texts()).select(
        "file_id",
        "line_count",
        "char_count",
        "preview",
        "candidate_count",
        "header_lines",
    )


def frequent_header_lines(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten most frequent heading lines in each folder, as the basis for a new template."""
    tables = Tables(spark, source)
    return profiling.frequent_headings(
        documents.assemble_texts(tables.files_for_parsing(), tables.read("page_reads"))
    )
