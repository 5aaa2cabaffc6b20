"""Read the cells of the first sheet of an ``.xlsx`` workbook as strings."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

# Built-in number format IDs for dates and datetimes, and the epochs of Excel's 1900 and 1904
# date systems.
_DATE_FORMATS = [*range(14, 18), *range(27, 32), *range(34, 37), *range(50, 59)]
_DATE_TIME_FORMAT = 22
_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)

# Matches literals and colour, locale and duration tokens in a custom number format.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[(?![hs]+\])[^\]]*\]|am/pm')


def _iter_elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream XML elements with the given tag from a workbook part, clearing each after use."""
    if part is None:
        return
    tag_suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _text(string: ElementTree.Element) -> str:
    """Return the text of a shared or inline string (plain or rich), excluding phonetic hints."""
    if len(string) == 1 and string[0].tag.endswith("}t"):
        return string[0].text or ""
    text_nodes = string.findall("{*}t") + string.findall("{*}r/{*}t")
    return "".join(node.text or "" for node in text_nodes)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_date_styles(archive: zipfile.ZipFile, part: str | None) -> dict[str, bool]:
    """Map the index of each date cell style to whether it includes a time component."""
    has_time = dict.fromkeys(_DATE_FORMATS, False) | {_DATE_TIME_FORMAT: True}
    for num_fmt in (
        entry for group in _iter_elements(archive, part, "numFmts") for entry in group
    ):
        tokens = set(
            _FORMAT_LITERAL_PATTERN.sub("", num_fmt.attrib["formatCode"].lower())
        )
        fmt_id, shows_time = int(num_fmt.attrib["numFmtId"]), bool(tokens & set("hs"))
        has_time.pop(fmt_id, None)
        if tokens & set("dy") or "m" in tokens and not shows_time:
            has_time[fmt_id] = shows_time
    fmt_ids = (
        int(style.get("numFmtId", 0))
        for group in _iter_elements(archive, part, "cellXfs")
        for style in group
    )
    return {
        str(index): has_time[fmt_id]
        for index, fmt_id in enumerate(fmt_ids)
        if fmt_id in has_time
    }


def first_sheet(content: bytes, date_mark: str = "") -> Iterator[tuple[int, list[str]]]:
    """Yield ``(row number, cells)`` from the first sheet, leaving numbers exactly as stored.

    Dates are formatted as ``yyyy-MM-dd`` and prefixed with ``date_mark``. ``HH:mm:ss`` is appended
    if the cell format includes a time.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {}
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        target = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[1:]
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target

    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    sheet_id = [value for name, value in sheet.items() if name.endswith("}id")][0]
    uses_1904 = any(
        pr.get("date1904") in ("1", "true") for pr in workbook.findall("{*}workbookPr")
    )
    epoch = _EPOCH_1904 if uses_1904 else _EPOCH_1900
    shared_strings = [
        _text(si) for si in _iter_elements(archive, parts.get("sharedStrings"), "si")
    ]
    date_styles = _read_date_styles(archive, parts.get("styles"))

    def parse_cell(cell: ElementTree.Element, namespace: str) -> str:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            return "".join(map(_text, cell.findall(namespace + "is")))
        value = cell.findtext(namespace + "v") or ""
        if value and kind == "s":
            return shared_strings[int(value)]
        if (
            value
            and kind == "n"
            and (has_time := date_styles.get(cell.get("s", "0"))) is not None
        ):
            timestamp = epoch + timedelta(seconds=round(float(value) * 86_400))
            return date_mark + str(timestamp if has_time else timestamp.date())
        if value and kind == "d":
            return date_mark + value[:19].replace("T", " ").removesuffix(" 00:00:00")
        return value

    row_no = 0
    for row in _iter_elements(archive, parts[sheet_id], "row"):
        row_no = int(row.get("r", row_no + 1))
        namespace = row.tag.removesuffix("row")
        cells: list[str] = []
        for cell in row.findall(namespace + "c"):
            cells.extend(
                [""] * (_parse_column_number(cell.get("r", "")) - 1 - len(cells))
            )
            cells.append(parse_cell(cell, namespace))
        while cells and not cells[-1]:
            cells.pop()
        yield row_no, cells
