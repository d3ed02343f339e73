"""Decode the stored cell values of an XLSX file as strings. Runs inside Spark tasks."""

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from io import BytesIO
from xml.etree import ElementTree

# Exceptions raised when decoding a truncated, corrupt, encrypted or non-XLSX file.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Number format IDs that the XLSX specification defines as dates or times.
_BUILT_IN_DATE_FORMATS = {*range(14, 23), 45, 46, 47}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_LETTERS = re.compile("[dmyhs]", re.IGNORECASE)
_MAX_COLUMNS = 16_384
_CHUNK_BYTES = 16_384


class Workbook:
    """An open XLSX workbook. ``sheets`` lists each sheet's name and part path in tab order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(BytesIO(content))
        workbook_part = dict(self._links("").values())["officeDocument"]
        relationships = self._links(workbook_part)
        parts = dict(relationships.values())
        root = self._parse(workbook_part)

        self.sheets = []
        for sheet in root.iterfind("{*}sheets/{*}sheet"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            self.sheets.append((attributes["name"], relationships[attributes["id"]][1]))

        self._value_tag, self._inline_tag, self._run_tag, self._text_tag = [
            root.tag.removesuffix("workbook") + name for name in ("v", "is", "r", "t")
        ]
        self._counts_from_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in root.iterfind("{*}workbookPr")
        )
        self._date_styles = (
            self._read_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        self._strings = []
        if shared_strings_part := parts.get("sharedStrings"):
            self._strings += map(
                self._joined_runs, self._children(shared_strings_part, "{*}sst")
            )

    def rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and positional cell values of each non-empty row."""
        row_no, column_number = 0, cache(_column_number)
        for row in self._children(part, "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            cells, column = {}, 0
            for cell in row:
                column = (
                    column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
                )
                if text := self._cell_text(cell):
                    cells[column] = text
            if cells:
                yield row_no, list(map(cells.get, range(1, max(cells) + 1)))

    def _cell_text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._joined_runs, cell.findall(self._inline_tag)))
        raw_value = cell.findtext(self._value_tag)
        if not raw_value:
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "n":
            if cell.get("s", "0") in self._date_styles:
                return self._date_text(raw_value)
            return (
                raw_value if raw_value.lstrip("-").isdigit() else repr(float(raw_value))
            )
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return (
                datetime.fromisoformat(raw_value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        return raw_value

    def _date_text(self, raw_value: str) -> str:
        days = float(raw_value)
        if self._counts_from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # Excel's 1900 leap year bug: serial date 60 is the nonexistent 29 February 1900.
            epoch = datetime(1899, 12, 31 if 0 < days < 60 else 30)
        try:
            return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
        except OverflowError:
            return raw_value

    def _joined_runs(self, element: ElementTree.Element) -> str:
        text = element.findtext(self._text_tag, "")
        for run in element.findall(self._run_tag):
            text += run.findtext(self._text_tag, "")
        return text

    def _read_date_styles(self, part: str) -> set[str]:
        styles = self._parse(part)
        is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERALS.sub(
                "", custom_format.attrib["formatCode"]
            ).partition(";")[0]
            is_date[int(custom_format.attrib["numFmtId"])] = bool(
                _DATE_LETTERS.search(code)
            )
        fmt_ids = [
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        ]
        return {
            str(index) for index, fmt_id in enumerate(fmt_ids) if is_date.get(fmt_id)
        }

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each of a part's relationship IDs to the relationship type and target path."""
        directory, name = posixpath.split(part)
        rels = {}
        for rel in self._parse(posixpath.join(directory, "_rels", f"{name}.rels")):
            target = posixpath.normpath(posixpath.join(directory, rel.attrib["Target"]))
            rels[rel.attrib["Id"]] = (
                posixpath.basename(rel.attrib["Type"]),
                target.lstrip("/"),
            )
        return rels

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _children(self, part: str, parent_path: str) -> Iterator[ElementTree.Element]:
        """Stream the children of ``parent_path`` without loading the whole part into memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as source:
            while chunk := source.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.iterfind(parent_path):
                    # The last child may continue in the next chunk.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.iterfind(f"{parent_path}/*")


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based index (``AB`` is 28), or 0 for an empty string."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    if not 0 <= number <= _MAX_COLUMNS:
        raise ValueError(f"No such column: {letters}")
    return number
