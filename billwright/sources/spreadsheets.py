"""Export invoice lines as .xlsx files for end users: one file per size-limited sheet, each written by one task."""

import io
import re
import uuid
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    encode,
    length,
    lit,
    octet_length,
    replace,
    size,
    transform,
    when,
)

from billwright.schemas import to_ddl
from billwright.sources.storage import Location

# Maximum number of rows per sheet, excluding the header.
MAX_ROWS = 2**20 - 1
# Maximum cell length that spreadsheet applications accept, in UTF-16 code units.
MAX_CELL_LENGTH = 32_767

_MANIFEST_FIELDS = {
    "sheet_name": "string",
    "sheet_no": "bigint",
    "file_name": "string",
    "line_count": "bigint",
    "overlong_cells": "bigint",
}

# Package parts that Office Open XML requires for a single-sheet workbook.
_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_RELATIONS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_CONTENT_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_CONTENT_TYPES = (
    f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE}.sheet.main+xml"/>'
    f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE}.worksheet+xml"/></Types>'
)
_LINK = (
    f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONS}/%s" Target="%s"/></Relationships>'
)
_WORKBOOK = (
    f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATIONS}">'
    '<sheets><sheet name=%s sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_SHEET = f'<worksheet xmlns="{_MAIN}"><sheetData>%s</sheetData></worksheet>'
_CELL_START = '<c t="inlineStr"><is><t xml:space="preserve">'
_CELL_END = "</t></is></c>"
# Invalid XML characters are escaped as _xHHHH_, as is any '_' that would be parsed as the start of such an escape.
_INVALID_XML_CHARS = re.compile(f"[\x00-\x08\x0b-\x1f{chr(0xFFFE)}{chr(0xFFFF)}]")
_LOOKS_ESCAPED = re.compile("_x(?=[0-9A-Fa-f]{4})")


def _row_xml(values: Column) -> Column:
    def render_cell(value: Column) -> Column:
        text = value
        for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = replace(text, lit(character), lit(entity))
        return when(
            value != "", concat(lit(_CELL_START), text, lit(_CELL_END))
        ).otherwise("<c/>")

    return concat(
        lit("<row>"), array_join(transform(values, render_cell), ""), lit("</row>")
    )


def write_spreadsheets(
    paginated_df: DataFrame, columns: Sequence[str], folder: Location
) -> DataFrame:
    """Write ``<sheet_name> <sheet_no>.xlsx`` files containing the string ``columns``, sorted by ``row_no``.

    Files are written lazily, when the returned manifest is evaluated. Each write is atomic, so task
    retries are safe. Cells are never truncated; the manifest counts those over the limit in ``overlong_cells``.
    """
    folder_uri = folder.arrow_uri()
    header = f"<row>{''.join(_CELL_START + escape(column) + _CELL_END for column in columns)}</row>"

    def escape_invalid_chars(xml: str) -> str:
        return _INVALID_XML_CHARS.sub(
            lambda match: f"_x{ord(match[0]):04X}_", _LOOKS_ESCAPED.sub("_x005F_x", xml)
        )

    def build_xlsx(sheet_name: str, xml_rows: list[str]) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as zip_file:
            zip_file.writestr("[Content_Types].xml", _CONTENT_TYPES)
            zip_file.writestr(
                "_rels/.rels", _LINK % ("officeDocument", "xl/workbook.xml")
            )
            zip_file.writestr(
                "xl/_rels/workbook.xml.rels",
                _LINK % ("worksheet", "worksheets/sheet1.xml"),
            )
            zip_file.writestr(
                "xl/workbook.xml",
                _WORKBOOK % escape_invalid_chars(quoteattr(sheet_name)),
            )
            zip_file.writestr(
                "xl/worksheets/sheet1.xml",
                _SHEET % escape_invalid_chars("".join([header, *xml_rows])),
            )
        return buffer.getvalue()

    def write_sheet(table: pa.Table) -> pa.Table:
        sheet_name = table["sheet_name"][0].as_py()
        sheet_no = table["sheet_no"][0].as_py()
        file_system, base_path = FileSystem.from_uri(folder_uri)
        file_system.create_dir(base_path)
        temp_path = f"{base_path}/.{uuid.uuid4().hex}"
        file_name = f"{sheet_name} {sheet_no}.xlsx"
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(
                build_xlsx(sheet_name, table.sort_by("row_no")["xml"].to_pylist())
            )
        file_system.move(temp_path, f"{base_path}/{file_name}")
        overlong_cells = sum(table["overlong"].to_pylist())
        return pa.table(
            [[sheet_name], [sheet_no], [file_name], [len(table)], [overlong_cells]],
            list(_MANIFEST_FIELDS),
        )

    def exceeds_cell_limit(value: Column) -> Column:
        return (octet_length(value) > MAX_CELL_LENGTH) & (
            length(encode(value, "UTF-16LE")) > 2 * MAX_CELL_LENGTH
        )

    values = array(*columns)
    overlong_count = size(F.filter(values, exceeds_cell_limit)).alias("overlong")
    rendered_df = paginated_df.select(
        "sheet_name",
        "sheet_no",
        "row_no",
        _row_xml(values).alias("xml"),
        overlong_count,
    )
    return rendered_df.groupBy("sheet_name", "sheet_no").applyInArrow(
        write_sheet, to_ddl(_MANIFEST_FIELDS)
    )
