"""A minimal .xlsx writer, and a naive reference reader for validating the library's reader."""

import io
import re
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from html import escape, unescape

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Style 1 is a built-in date, 2 a custom date, 3 a number with date letters in its color and suffix.
STYLES = """<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm"/>
<numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
MISSING_MARKERS = ("", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "NaN", "nan")


class RawXmlCell(str):
    """Raw cell XML that is written to the sheet verbatim."""


def _cell_to_xml(value):
    if isinstance(value, RawXmlCell):
        return value
    if isinstance(value, str):
        return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return "<c/>" if value is None else f"<c><v>{value}</v></c>"


def _links(*relationships):
    items = "".join(
        f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for index, (kind, target) in enumerate(relationships)
    )
    return f"<Relationships>{items}</Relationships>"


def workbook(sheets, strings="", settings=""):
    """Return .xlsx bytes built from a mapping of sheet names to lists of rows."""
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    workbook_xml = f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>'
    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": workbook_xml,
        "xl/_rels/workbook.xml.rels": _links(
            *(("worksheet", f"/xl/tab{index}.xml") for index in range(len(sheets))),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{STYLES}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{strings}</sst>",
    }
    for index, rows in enumerate(sheets.values()):
        rows_xml = "".join(
            f"<row>{''.join(map(_cell_to_xml, row))}</row>" for row in rows
        )
        worksheet_xml = (
            f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        parts[f"xl/tab{index}.xml"] = worksheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for path, text in parts.items():
            package.writestr(zipfile.ZipInfo(path), text)
    return buffer.getvalue()


def read_sample_workbook(content):
    """Parse a sample workbook into {sheet: (headers, {row: {header: (column, type, text)}})}.

    Returns None if the content is not a ZIP archive. Relies on the exact XML formatting of the
    sample files, and shares no code with the library's reader.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    format_ids = re.findall(r'<xf numFmtId="(\d+)"', parts["xl/styles.xml"])
    paths = dict(
        re.findall(r'Id="(\w+)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )

    def parse_cell(attributes, body):
        if attributes.get("t") == "s":
            body = shared_strings[int(re.search(r"<v>(\d+)", body)[1])]
        text = unescape(re.sub("<f>.*?</f>|<[^>]*>", "", body))
        if text in MISSING_MARKERS or attributes.get("t") == "e":
            return None
        if attributes.get("t") == "b":
            return "boolean", str(text == "1").lower()
        if "t" in attributes:
            return "text", text
        if format_ids[int(attributes.get("s", 0))] in ("14", "22"):
            seconds = round(float(text) * 86_400)
            return "date", str(datetime(1899, 12, 30) + timedelta(seconds=seconds))
        return "number", text

    def parse_sheet(xml):
        cells = {}
        for attributes, body in re.findall("(?s)<c ([^>]*[^/])>(.*?)</c>", xml):
            attributes = dict(re.findall(r'(\w+)="(.*?)"', attributes))
            if cell := parse_cell(attributes, body):
                letters, row = re.fullmatch(r"([A-Z]+)(\d+)", attributes["r"]).groups()
                column = sum(
                    (ord(c) - 64) * 26**i for i, c in enumerate(reversed(letters))
                )
                cells[int(row), column] = cell
        headers, seen, rows = [], Counter(), {}
        for position in range(max((column for _, column in cells), default=0)):
            header = cells.get((1, position + 1), ("", f"Unnamed: {position}"))[1]
            headers.append(f"{header}.{seen[header]}" if seen[header] else header)
            seen[header] += 1
        for (row, column), cell in cells.items():
            if row > 1:
                rows.setdefault(row, {})[headers[column - 1]] = (column, *cell)
        return headers, rows

    sheets = re.findall(r'<sheet name="(.*?)".*?r:id="(\w+)"', parts["xl/workbook.xml"])
    return {
        unescape(name): parse_sheet(parts[f"xl/{paths[rel_id]}"])
        for name, rel_id in sheets
    }
