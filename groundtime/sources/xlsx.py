"""Streaming reader and writer for individual xlsx files, used by the workbook jobs."""

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import cache, partial
from itertools import batched, chain
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from xml.sax.saxutils import quoteattr

# Built-in ECMA-376 number format IDs for dates and for time-only values.
DATE_FORMAT_IDS = frozenset(
    [14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 54, 57, 58]
)
TIME_FORMAT_IDS = frozenset([18, 19, 20, 21, 32, 33, 45, 46, 47])

_READ_BYTES = 1 << 14
_SMALL_SHEET_BYTES = 128 << 20
_ROWS_PER_CHUNK = 1_000
_ROW_NUMBER = re.compile(rb'\s*<row r="(\d+)"')
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]|general')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_PART = "worksheets/sheet{n}.xml"
# Cell style 1 is the date format.
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
)


@cache
def column_index(letters: str) -> int:
    """Convert column letters such as ``A`` or ``AB`` to a zero-based index."""
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    if not 0 < index <= 16_384:
        raise ValueError(f"no such column: {letters!r}")
    return index - 1


def column_letters(index: int) -> str:
    """Convert a zero-based index to column letters. Inverse of ``column_index``."""
    return (column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _format_time(number: str) -> str:
    seconds = int(abs(float(number)) * 86_400 + 0.5)
    sign = "-" if seconds and float(number) < 0 else ""
    return f"{sign}{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def _format_date(number: str, from_1904: bool) -> str:
    days = float(number)
    # Day 60 in the 1900 date system is the nonexistent 1900-02-29, so earlier days use an epoch one day later.
    epoch = (
        datetime(1904, 1, 1)
        if from_1904
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    return (epoch + timedelta(seconds=(days * 86_400 + 0.5) // 1)).isoformat(" ")


def _get_number_formatter(
    format_id: int, format_code: str | None, from_1904: bool
) -> Callable[[str], str]:
    if format_code:
        symbols = set(_FORMAT_LITERALS.sub("", format_code.lower()))
        has_time = bool(symbols & set("hs["))
        # "m" means minutes if other time symbols are present, and months otherwise.
        has_date = bool(symbols & set("yd" if has_time else "ymd"))
    else:
        has_time = format_id in TIME_FORMAT_IDS
        has_date = format_id in DATE_FORMAT_IDS
    if has_date:
        return partial(_format_date, from_1904=from_1904)
    return _format_time if has_time else str


def _encode(markup: str) -> bytes:
    """Encode as UTF-8, escaping characters that are illegal in XML with the OOXML ``_xHHHH_`` notation."""
    if "_x" in markup or not markup.isprintable():
        markup = _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", markup)
    return markup.encode()


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


class WorkbookSplit(NamedTuple):
    """An input split covering every ``of``-th chunk of rows, so a large workbook can be decoded in parallel."""

    number: int = 0
    of: int = 1

    def owns(self, row_no: int) -> bool:
        """Return whether a row belongs to this split."""
        return row_no // _ROWS_PER_CHUNK % self.of == self.number

    def thin_out(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        """Replace each XML block known to hold only other splits' rows with one empty row, to reduce parsing."""
        remainder = b""
        for chunk in chunks:
            rows_xml, closing_tag, remainder = (remainder + chunk).rpartition(b"</row>")
            first, last = (
                _ROW_NUMBER.match(rows_xml, offset)
                for offset in (0, rows_xml.rfind(b"<row"))
            )
            if not closing_tag:
                yield remainder
                remainder = b""
            elif (
                first
                and last
                and self._skips(int(first[1]), int(last[1]))
                and b"CDATA" not in rows_xml
            ):
                yield b'<row r="%s"/>' % last[1]
            else:
                yield rows_xml + closing_tag
        yield remainder

    def _skips(self, first_row_no: int, last_row_no: int) -> bool:
        return (
            first_row_no // _ROWS_PER_CHUNK == last_row_no // _ROWS_PER_CHUNK
            and not self.owns(first_row_no)
        )


class Workbook:
    """An in-memory xlsx file whose sheets are parsed as streams, one row at a time."""

    def __init__(self, content: bytes):
        self._package = zipfile.ZipFile(io.BytesIO(content))
        main_part = dict(self._relations("").values())["officeDocument"]
        relationships = self._relations(main_part)
        parts = dict(relationships.values())
        workbook = fromstring(self._package.read(main_part))
        tags = (
            workbook.tag.removesuffix("workbook") + name
            for name in ("v", "is", "r", "t")
        )
        self._value_tag, self._inline_tag, self._run_tag, self._text_tag = tags
        self._tabs = [
            (
                sheet.attrib["name"],
                relationships[
                    next(v for k, v in sheet.attrib.items() if k.endswith("}id"))
                ][1],
            )
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        ]
        if not self._tabs:
            raise ValueError("the package has no sheets")
        strings_part = parts.get("sharedStrings")
        self._strings = (
            [self._text(item) for item in self._stream(strings_part, "{*}sst")]
            if strings_part
            else []
        )
        from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        self._displays = (
            self._read_styles(parts["styles"], from_1904) if "styles" in parts else {}
        )

    def rows(
        self,
        sheets: Collection[str | int] | None = None,
        share: WorkbookSplit = WorkbookSplit(),
    ) -> Iterator[tuple[int, int, str, list[str | None]]]:
        """Yield the sheet index, row number, sheet name and cell text of each non-empty row in the selected sheets."""
        for sheet_index, (name, part) in enumerate(self._tabs):
            if sheets is not None and name not in sheets and sheet_index not in sheets:
                continue
            row_no = 0
            for row in self._stream(part, "*/{*}sheetData", share):
                row_no = int(row.get("r", row_no + 1))
                if row_no.bit_length() > 63:
                    raise ValueError(f"row number {row_no} is out of range")
                if share.owns(row_no) and (cells := self._cells(row)):
                    yield sheet_index, row_no, name, cells

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        folder, name = posixpath.split(part)
        relationships = fromstring(
            self._package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in relationships
        }

    def _read_styles(
        self, part: str, from_1904: bool
    ) -> dict[str, Callable[[str], str]]:
        styles = fromstring(self._package.read(part))
        codes = {
            fmt.get("numFmtId"): fmt.get("formatCode")
            for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
        }
        format_ids = (
            style.get("numFmtId", "0") for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(style): _get_number_formatter(int(id_), codes.get(id_), from_1904)
            for style, id_ in enumerate(format_ids)
        }

    def _stream(
        self, part: str, parent_path: str, share: WorkbookSplit = WorkbookSplit()
    ) -> Iterator[Element]:
        """Yield the children of the element at ``parent_path``, discarding each once it has been consumed."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._package.open(part) as xml:
            for chunk in share.thin_out(iter(partial(xml.read, _READ_BYTES), b"")):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    # The last child may still be incomplete.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/*")

    def _text(self, item: Element) -> str:
        """Concatenate a string item's plain text and rich text runs, ignoring phonetic guides."""
        text = item.findtext(self._text_tag, "")
        for run in item.findall(self._run_tag):
            text += run.findtext(self._text_tag, "")
        return _unescape(text)

    def _cells(self, row: Element) -> list[str | None]:
        values = {}
        column = -1
        for cell in row:
            address = cell.get("r")
            column = (
                column_index(address.rstrip("0123456789")) if address else column + 1
            )
            if (value := self._value(cell)) is not None:
                values[column] = value
        return list(map(values.get, range(max(values, default=-1) + 1)))

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._inline_tag)
            return None if item is None else self._text(item)
        raw_value = cell.findtext(self._value_tag)
        if not raw_value:
            return raw_value if cell_type == "str" else None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return raw_value[:19].replace("T", " ")
        if cell_type != "n":
            return _unescape(raw_value)
        try:
            return self._displays.get(cell.get("s", "0"), str)(raw_value)
        except (OverflowError, ValueError):
            return raw_value


def _build_metadata_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Build the XML for every package part except the worksheets, keyed by path."""

    def render_per_sheet(markup: str) -> str:
        return "".join(
            markup.format(n=n, name=quoteattr(name))
            for n, name in enumerate(sheet_names, 1)
        )

    rels_tag = f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
            + render_per_sheet(
                f'<Override PartName="/xl/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
            )
            + f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
        ),
        "_rels/.rels": (
            f'{rels_tag}<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>"
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            + render_per_sheet('<sheet name={name} sheetId="{n}" r:id="rId{n}"/>')
            + "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            f'{rels_tag}<Relationship Id="rId0" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>'
            + render_per_sheet(
                f'<Relationship Id="rId{{n}}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{_SHEET_PART}"/>'
            )
            + "</Relationships>"
        ),
        "xl/styles.xml": _STYLES_XML,
    }


def write_workbook(
    target: BinaryIO, sheets: Iterable[tuple[str, Iterable[str]]]
) -> None:
    """Stream a workbook to ``target``. Each sheet is a name and an iterable of ``<row>`` XML fragments."""
    sheet_names = []
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as package:
        for name, rows_xml in sheets:
            sheet_names.append(name)
            chunks = (b"".join(map(_encode, rows)) for rows in batched(rows_xml, 256))
            # Older spreadsheet applications reject ZIP64, so enable it only for sheets that may need it.
            buffer = bytearray(f"<worksheet {_MAIN_XMLNS}><sheetData>".encode())
            while len(buffer) < _SMALL_SHEET_BYTES and (chunk := next(chunks, None)):
                buffer += chunk
            member = "xl/" + _SHEET_PART.format(n=len(sheet_names))
            with package.open(
                member, "w", force_zip64=len(buffer) >= _SMALL_SHEET_BYTES
            ) as sheet:
                sheet.writelines(chain([buffer], chunks, [b"</sheetData></worksheet>"]))
        for member, xml in _build_metadata_parts(sheet_names).items():
            package.writestr(member, xml)
