"""Build small XLSX files for tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

# Number format for each cell style index: a built-in format ID or a custom format code.
NUMBER_FORMATS = [0, 14, "dd/mm/yyyy hh:mm", '0.00" m2"', r"[Red]0.0\d"]
GENERAL, BUILT_IN_DATE, CUSTOM_DATE, QUOTED_UNIT, ESCAPED_UNIT = range(
    len(NUMBER_FORMATS)
)


class RawXmlCell(NamedTuple):
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str = ""


def build_numeric_cell(raw_value: str, style: int = GENERAL) -> RawXmlCell:
    return RawXmlCell(f's="{style}"', f"<v>{raw_value}</v>")


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], date1904: bool = False
) -> bytes:
    """Return XLSX bytes for the given sheets, each a list of rows or a string of raw row XML.

    String values are stored in the shared strings table. None cells and empty rows are omitted.
    """
    shared_strings: dict[str, int] = {}

    def render_cell(value, address: str) -> str:
        if isinstance(value, str):
            value = RawXmlCell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        return f'<c r="{address}" {value.attributes}>{value.content}</c>'

    def render_row(values: Sequence, row_no: int) -> str:
        cells = [
            render_cell(v, f"{_get_column_letters(i)}{row_no}")
            for i, v in enumerate(values)
            if v is not None
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>' if values else ""

    parts, sheet_elements = {}, []
    relationships = [("styles", "styles.xml"), ("sharedStrings", "/xl/strings.xml")]
    for index, (name, rows) in enumerate(sheets.items()):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(map(render_row, rows, range(1, len(rows) + 1)))
        )
        # Number the parts in reverse sheet order, so readers must resolve them via relationships.
        part_path = f"tabs/sheet{len(sheets) - index}.xml"
        parts[f"xl/{part_path}"] = (
            f'<worksheet xmlns="{SPREADSHEETML_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheet_elements.append(
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="L{len(relationships)}"/>'
        )
        relationships.append(("worksheet", part_path))

    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts |= {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _links(relationships),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEETML_NS}" xmlns:r="{OFFICE_RELATIONSHIPS_NS}"><workbookPr date1904="{date1904:d}"/>'
            f"<sheets>{''.join(sheet_elements)}</sheets></workbook>"
        ),
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEETML_NS}">{strings_xml}</sst>',
        "xl/styles.xml": _build_styles_xml(),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _get_column_letters(index: int) -> str:
    return (_get_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        65 + index % 26
    )


def _links(relationships: Sequence[tuple[str, str]]) -> str:
    elements = [
        f'<Relationship Id="L{index}" Type="{OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    ]
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(elements)}</Relationships>'


def _build_styles_xml() -> str:
    format_ids = {
        code: code if isinstance(code, int) else 164 + i
        for i, code in enumerate(NUMBER_FORMATS)
    }
    custom_formats = [
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for code, format_id in format_ids.items()
        if isinstance(code, str)
    ]
    styles = [f'<xf numFmtId="{format_id}"/>' for format_id in format_ids.values()]
    return (
        f'<styleSheet xmlns="{SPREADSHEETML_NS}"><numFmts>{"".join(custom_formats)}</numFmts>'
        f"<cellXfs>{''.join(styles)}</cellXfs></styleSheet>"
    )
