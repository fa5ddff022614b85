"""Parse cell values from the first sheet of a workbook."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import chain
from string import ascii_uppercase
from typing import BinaryIO
from xml.etree import ElementTree

from tallyward.sources.xlsx import BOOLEAN, MAX_COLUMNS, MAX_ROWS, NUMBER, TEXT, TIME

SheetRow = tuple[int, dict[int, tuple[str, int]]]

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Date serial numbers at or above this value can overflow the year 9999.
_MAX_DATE_SERIAL = 2_957_003
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def read_first_sheet(content: bytes | BinaryIO) -> Iterator[SheetRow]:
    """Yield the first sheet's non-empty rows as (row number, cells by zero-based column index).

    Rows are parsed lazily, so corruption may not be detected until after the last row is yielded.
    """
    with zipfile.ZipFile(
        io.BytesIO(content) if isinstance(content, bytes) else content
    ) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        parts = _read_relationships(archive, workbook_part)
        sheets = [
            archive.getinfo(parts[relationship_id])
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, relationship_id in sheet.items()
            if attribute.endswith("}id")
        ]
        _verify_parts(
            archive, apart_from={sheets[0].filename, parts.get("sharedStrings")}
        )
        shared_strings = [
            _parse_rich_text(item)
            for item in _scan(archive, parts.get("sharedStrings"), "si")
        ]
        date_styles = _read_date_styles(archive, parts.get("styles"))
        is_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )

        row_number = 0
        for row in _scan(archive, sheets[0].filename, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, column = {}, -1
            for cell in row:
                column = (
                    _column_index(cell.get("r")) if "r" in cell.attrib else column + 1
                )
                text, kind = _parse_cell_value(
                    cell, shared_strings, date_styles, is_1904_epoch
                )
                if text:
                    cells[column] = text, kind
            if not 0 < row_number <= MAX_ROWS or max(cells, default=0) >= MAX_COLUMNS:
                raise ValueError(f"row {row_number} reaches outside the sheet")
            if cells:
                yield row_number, cells


def _verify_parts(archive: zipfile.ZipFile, apart_from: set[str | None]) -> None:
    """Raise if a part fails its checksum. Parts in ``apart_from`` are verified when parsed instead."""
    for member in archive.infolist():
        if member.filename not in apart_from:
            with archive.open(member) as stream:
                while stream.read(2**20):
                    pass


def _scan(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements named ``tag`` from a part, clearing each after use to free memory."""
    if part is not None:
        suffix = "}" + tag
        with archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts that ``part`` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for rel in _scan(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _read_date_styles(archive: zipfile.ZipFile, part: str | None) -> set[int]:
    """Return the indices of the styles that format a numeric cell as a date or time."""
    if part is None:
        return set()
    styles = ElementTree.fromstring(archive.read(part))
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        is_date[int(custom_format.attrib["numFmtId"])] = any(
            symbol in symbols for symbol in "ymdhs"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index for index, format_id in enumerate(format_ids) if is_date.get(format_id)
    }


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ascii_uppercase.index(letter) + 1
    return index - 1


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string, ignoring phonetic hints."""
    runs = chain.from_iterable(
        child if child.tag.endswith("}r") else [child] for child in item
    )
    text = "".join(run.text or "" for run in runs if run.tag.endswith("}t"))
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_cell_value(
    cell: ElementTree.Element,
    shared_strings: list[str],
    date_styles: set[int],
    is_1904_epoch: bool,
) -> tuple[str | None, int]:
    raw_value = None
    for child in cell:
        if child.tag.endswith("}is"):
            return _parse_rich_text(child), TEXT
        if child.tag.endswith("}v"):
            raw_value = child.text
    cell_type = cell.get("t", "n")
    if not raw_value or cell_type in ("str", "e"):
        return raw_value, TEXT
    if cell_type == "s":
        return shared_strings[int(raw_value)], TEXT
    if cell_type == "b":
        return raw_value, BOOLEAN
    if cell_type == "d":
        timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None) + timedelta(
            seconds=0.5
        )
        return timestamp.isoformat(" ", "seconds"), TIME
    number = Decimal(raw_value)
    if not math.isfinite(number):
        raise ValueError(f"{raw_value} is no number that a cell can hold")
    if int(cell.get("s", 0)) in date_styles and 0 <= number < _MAX_DATE_SERIAL:
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = (
            datetime(1904, 1, 1)
            if is_1904_epoch
            else datetime(1899, 12, 30 + (number < 60))
        )
        seconds = int(number * 86_400 + Decimal("0.5"))
        return (epoch + timedelta(seconds=seconds)).isoformat(" "), TIME
    return (
        str(int(number)) if number == number.to_integral() else repr(float(number))
    ), NUMBER
