"""Read and write cell values in single-sheet XLSX files. Runs on executors, one file at a time."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import lru_cache
from typing import IO, NamedTuple
from xml.etree.ElementTree import Element, ParseError, XMLPullParser, fromstring
from xml.parsers.expat import ExpatError, ParserCreate
from xml.sax.saxutils import escape, quoteattr

MAX_SHEET_ROWS = 1_048_576
_READ_CHUNK_BYTES = 1 << 14
# Larger parts are streamed instead of being loaded into memory.
_WHOLE_PART_BYTES = 1 << 22

# Namespaces and content types of the Office Open XML standard.
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"

# Matches characters that are illegal in XML, and underscores that would be read as the start of an escape sequence.
_NEEDS_ESCAPE_RE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

# Fast-path patterns for the string and cell markup that spreadsheet programs usually write. Regex matching is twice
# as fast as building an element for every tag. Corrupt parts and any other markup fall back to the XML parser.
_XML_DECLARATION_RE = re.compile(
    r"""<\?xml version=.1\.0.(?: encoding=.(?i:utf-8)["'])?(?: standalone=.\w+.)? ?\?>|"""
)
_TEXT_START_PATTERN = '<t(?: xml:space="preserve")?>'
_TEXT_RE = re.compile(f"{_TEXT_START_PATTERN}([^<]*+)</t>")
_FONT_PATTERN = r"<rPr>(?:<(?!row|si)\w++(?: [^<>]*)?/>)*+</rPr>"
_STRING_PATTERN = f"(?:{_TEXT_RE.pattern}|((?:<r>(?:{_FONT_PATTERN})?{_TEXT_START_PATTERN}[^<]*+</t></r>)++))"
_SHARED_STRING_RE = re.compile(f"<si>{_STRING_PATTERN}")
_ROW_START_RE = re.compile('<row r="([0-9]++)"[^<>]*+(?<!/)>')
_CELL_OR_REMAINDER_RE = re.compile(
    r'<c r="([A-Z]++)[0-9]*+"(?: s="[0-9]++")?(?: t="(\w++)")?'
    f"(?:/>|>(?:<v>([^<]*+)</v>|<is>{_STRING_PATTERN}</is>)?</c>)|(?s:.+)"
)
_BOOLEAN_STRINGS = {"0": "False", "1": "True"}


class UnreadableWorkbookError(Exception):
    """Raised when the content is empty, truncated or not a valid workbook."""


class Sheet(NamedTuple):
    """A sheet's name and cell text, keyed by 1-based row and column number. Empty and error cells are omitted."""

    name: str
    rows: dict[int, dict[int, str]]


def stream_first_sheet(
    content: bytes,
) -> tuple[str, Iterator[tuple[int, dict[int, str]]]]:
    """Return the name of the first sheet in workbook order and an iterator of its ``(row_number, cells)`` pairs.

    Numbers keep their stored digits and booleans become "True" or "False". Corruption may not be detected until
    the last row is read.
    """

    def iter_rows() -> Iterator[tuple[int, dict[int, str]]]:
        with _wrap_corruption_errors(), archive:
            local_name = lru_cache(_local)
            shared_strings = (
                _read_shared_strings(archive, parts["sharedStrings"], local_name)
                if "sharedStrings" in parts
                else []
            )
            yield from _read_sheet_rows(
                archive, parts[sheets[0]["id"]], shared_strings, local_name
            )

    with _wrap_corruption_errors():
        archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        sheets = [
            {_local(k): v for k, v in sheet.items()}
            for sheet in _elements(archive, workbook_part, "sheet")
        ]
        return sheets[0]["name"], iter_rows()


def read_first_sheet(content: bytes) -> Sheet:
    """Load the entire first sheet into memory. Use only for sheets known to be small."""
    name, rows = stream_first_sheet(content)
    return Sheet(name, dict(rows))


@contextmanager
def _wrap_corruption_errors() -> Iterator[None]:
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error


def _local(tag: str) -> str:
    return tag.rpartition("}")[2]


def _elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    parser = XMLPullParser()
    local_name = lru_cache(_local)
    is_open = True
    with archive.open(part) as stream:
        while is_open:
            if chunk := stream.read(_READ_CHUNK_BYTES):
                parser.feed(chunk)
            else:
                parser.close()
                is_open = False
            for _, element in parser.read_events():
                if local_name(element.tag) == name:
                    yield element
                    element.clear()


def _split_elements_fast(archive: zipfile.ZipFile, part: str, name: str) -> list[str]:
    """Return the raw XML of each ``name`` element without its end tag. Requires a small, well-formed UTF-8 part."""
    if archive.getinfo(part).file_size > _WHOLE_PART_BYTES:
        raise ValueError("too large to hold")
    with archive.open(part) as stream:
        content = stream.read(_WHOLE_PART_BYTES + 1)
    ParserCreate(namespace_separator="}").Parse(content, True)
    source = content.decode()
    if "\r" in source:
        source = source.replace("\r\n", "\n").replace("\r", "\n")
    start_index = source.index(f"<{name}")
    end_tag = f"</{name}>"
    *elements, trailing_xml = source[start_index:].split(end_tag)
    if re.search(
        f"<[!?]|[<:]{name}[^A-Za-z]",
        source[_XML_DECLARATION_RE.match(source).end() : start_index] + trailing_xml,
    ):
        raise ValueError("unusual markup")
    return elements


def _read_shared_strings(
    archive: zipfile.ZipFile, part: str, local_name: Callable[[str], str]
) -> list[str]:
    with suppress(ExpatError, *_CORRUPTION_ERRORS):
        if all(
            matches := list(
                map(
                    _SHARED_STRING_RE.fullmatch,
                    _split_elements_fast(archive, part, "si"),
                )
            )
        ):
            return [_parse_text_fast(*match.groups("")) for match in matches]
    return [
        _extract_string_text(element, local_name)
        for element in _elements(archive, part, "si")
    ]


def _read_sheet_rows(
    archive: zipfile.ZipFile,
    part: str,
    shared_strings: list[str],
    local_name: Callable[[str], str],
) -> Iterable[tuple[int, dict[int, str]]]:
    with suppress(ExpatError, *_CORRUPTION_ERRORS):
        return list(
            _parse_rows_fast(_split_elements_fast(archive, part, "row"), shared_strings)
        )
    return _rows(_elements(archive, part, "row"), shared_strings, local_name)


def _parse_rows_fast(
    raw_rows: Iterable[str], shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    column_number = lru_cache(1 << 14)(_column_number)
    for row in raw_rows:
        if (
            not (start_tag := _ROW_START_RE.match(row))
            or not 1 <= (row_number := int(start_tag[1])) <= MAX_SHEET_ROWS
        ):
            raise ValueError("unusual row")
        cells = {}
        for letters, cell_type, value, text, runs in _CELL_OR_REMAINDER_RE.findall(
            row, start_tag.end()
        ):
            if not letters:
                raise ValueError("unusual cell")
            if not value or cell_type == "e":
                text = _parse_text_fast(text, runs)
            elif cell_type == "s":
                text = shared_strings[int(value)]
            else:
                text = (
                    _BOOLEAN_STRINGS[value]
                    if cell_type == "b"
                    else _parse_text_fast(value)
                )
            if text:
                cells[column_number(letters)] = text
        yield row_number, cells


def _parse_text_fast(source: str, runs: str = "") -> str:
    """Decode the raw XML of a plain string, or of rich text ``runs`` if given."""
    if runs:
        return "".join(map(_parse_text_fast, _TEXT_RE.findall(runs)))
    text = fromstring(f"<t>{source}</t>").text if "&" in source else source
    return _unescape_text(text) if "_x" in text else text


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in _elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


def _extract_string_text(element: Element, local_name: Callable[[str], str]) -> str:
    """Return the text of a plain or rich string element, excluding phonetic guides."""
    text = ""
    for child in element:
        if (tag := local_name(child.tag)) == "r":
            text += _extract_string_text(child, local_name)
        elif tag == "t" and child.text:
            text += _unescape_text(child.text)
    return text


def _unescape_text(text: str) -> str:
    """Decode ``_xHHHH_`` escape sequences, which represent UTF-16 code units that are illegal in XML."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rows(
    elements: Iterable[Element],
    shared_strings: list[str],
    local_name: Callable[[str], str],
) -> Iterator[tuple[int, dict[int, str]]]:
    row_number = 0
    column_number = lru_cache(1 << 14)(_column_number)
    for row in elements:
        row_number = int(row.get("r", row_number + 1))
        if not 1 <= row_number <= MAX_SHEET_ROWS:
            raise ValueError(f"no sheet has a row {row_number}")
        cells, column = {}, 0
        for cell in row:
            column = column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
            if text := _parse_cell_text(cell, shared_strings, local_name):
                cells[column] = text
        yield row_number, cells


def _parse_cell_text(
    cell: Element, shared_strings: list[str], local_name: Callable[[str], str]
) -> str | None:
    cell_type = cell.get("t")
    for child in cell:
        tag = local_name(child.tag)
        if tag == "is":
            return _extract_string_text(child, local_name)
        if tag == "v" and child.text and cell_type != "e":
            if cell_type == "s":
                return shared_strings[int(child.text)]
            return (
                str(child.text in ("1", "true"))
                if cell_type == "b"
                else _unescape_text(child.text)
            )
    return None


def write_sheet(
    target: IO[bytes], name: str, rows: Iterable[Sequence[str | float | None]]
) -> None:
    """Stream ``rows`` into a single-sheet workbook. Strings and numbers keep their type; None becomes an empty cell."""
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, xml in _build_static_parts(name).items():
            archive.writestr(part, xml)
        with io.TextIOWrapper(
            archive.open("xl/worksheets/sheet1.xml", "w"), "utf-8", newline=""
        ) as sheet:
            sheet.write(f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>')
            for row_number, values in enumerate(rows, 1):
                if row_number > MAX_SHEET_ROWS:
                    raise ValueError(f"a sheet holds at most {MAX_SHEET_ROWS} rows")
                cells = (
                    _build_cell_xml(f"{_column_letters(i)}{row_number}", v)
                    for i, v in enumerate(values, 1)
                    if v is not None
                )
                sheet.write(f'<row r="{row_number}">{"".join(cells)}</row>')
            sheet.write("</sheetData></worksheet>")


def _column_letters(column: int) -> str:
    quotient, remainder = divmod(column - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _build_cell_xml(address: str, value: str | float) -> str:
    if not isinstance(value, str):
        return f'<c r="{address}"><v>{value!r}</v></c>'
    text = _NEEDS_ESCAPE_RE.sub(
        lambda match: f"_x{ord(match[0]):04X}_", escape(value, {"\r": "&#13;"})
    )
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _build_static_parts(sheet_name: str) -> dict[str, str]:
    def build_relationships(rel_type: str, target: str) -> str:
        return (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
            f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/></Relationships>'
        )

    def build_override(part: str, part_type: str) -> str:
        return f'<Override PartName="{part}" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"/>'

    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
            f"{build_override('/xl/workbook.xml', 'sheet.main')}{build_override('/xl/worksheets/sheet1.xml', 'worksheet')}</Types>"
        ),
        "_rels/.rels": build_relationships("officeDocument", "xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": build_relationships(
            "worksheet", "worksheets/sheet1.xml"
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f'<sheets><sheet name={quoteattr(sheet_name)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
    }
