"""Serialize worksheet rows to XML and assemble the compressed chunks into an XLSX workbook."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice, product
from string import ascii_uppercase
from typing import BinaryIO, NamedTuple
from xml.sax.saxutils import quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyward.sources.xlsx import DATE, TEXT

# Illegal XML characters are escaped in the form ``_x001F_``, so literal text that looks like
# such an escape sequence must be escaped too.
_ILLEGAL_XML_CHARS = "[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
_NEEDS_ESCAPE = re.compile(
    f"[&<>\r]|{_ILLEGAL_XML_CHARS}|_(?=x[0-9A-Fa-f]{{4}}(?:_|{_ILLEGAL_XML_CHARS}))"
)
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
# XML before and after a cell value, indexed by cell kind. Style 1 is a date, style 2 a timestamp.
_CELL_OPENINGS = (
    '" t="inlineStr"><is><t xml:space="preserve">',
    '"><v>',
    '" t="b"><v>',
    '" s="1"><v>',
    '" s="2"><v>',
)
_CELL_CLOSINGS = ("</t></is></c>", "</v></c>", "</v></c>", "</v></c>", "</v></c>")
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
    '<numFmt numFmtId="165" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/>'
    '<xf numFmtId="165" applyNumberFormat="1"/></cellXfs></styleSheet>'
)

# Once a member's size or offset reaches this threshold, its 32-bit fields are set to the maximum
# and the actual values are stored in ZIP64 fields.
_ZIP64_FROM = 2**31
_ZIP64_LIMIT = 0xFFFFFFFF


class CompressedChunk(NamedTuple):
    """A chunk of worksheet XML, compressed independently so that any task can produce it."""

    deflated: bytes
    size: int
    checksum: int


def rows_xml(
    row_numbers: pa.Array, values: pa.ListArray, kinds: pa.ListArray
) -> pa.Array:
    """Serialize each row of a batch to XML using vectorized operations. Null cells are omitted."""
    row_lengths = pc.list_value_length(values).to_numpy()
    offsets = np.append(0, np.cumsum(row_lengths))
    row_idx = np.repeat(np.arange(len(row_lengths)), row_lengths)
    col_idx = np.arange(len(row_idx)) - offsets[row_idx]
    col_names = (
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product(ascii_uppercase, repeat=length)
    )
    cell_prefixes = pa.array(
        [f'<c r="{name}' for name in islice(col_names, row_lengths.max())], "string"
    )

    # Reports contain many repeated values, so serialize each distinct (value, kind) pair only once.
    encoded_values = (
        values.flatten().cast("string").dictionary_encode(null_encoding="encode")
    )
    pair_keys = pa.array(
        encoded_values.indices.to_numpy() * len(_CELL_OPENINGS)
        + kinds.flatten().to_numpy()
    )
    encoded_pairs = pair_keys.dictionary_encode()
    value_idx, pair_kinds = np.divmod(
        encoded_pairs.dictionary.to_numpy(), len(_CELL_OPENINGS)
    )
    contents = _cell_contents(
        encoded_values.dictionary.take(value_idx), pair_kinds
    ).take(encoded_pairs.indices)

    row_numbers = row_numbers.cast("string")
    cells = pc.binary_join_element_wise(
        cell_prefixes.take(col_idx), row_numbers.take(row_idx), contents, ""
    )
    row_contents = pc.binary_join(
        pa.ListArray.from_arrays(offsets, cells.fill_null("")), ""
    )
    return pc.binary_join_element_wise(
        '<row r="', row_numbers, '">', row_contents, "</row>", ""
    )


def _cell_contents(values: pa.Array, kinds: np.ndarray) -> pa.Array:
    """Build the XML that follows each cell reference.

    Dates are converted to Excel serial numbers, except those before 1900, which remain text.
    """
    escape_mask = pc.match_substring_regex(
        values, f"[&<>\r]|{_ILLEGAL_XML_CHARS}|_x"
    ).fill_null(False)
    escaped = [
        _NEEDS_ESCAPE.sub(_escape, text)
        for text in values.filter(escape_mask).to_pylist()
    ]
    values = pc.replace_with_mask(values, escape_mask, pa.array(escaped, "string"))

    since_1900 = pc.greater_equal(values, "1900").fill_null(False)
    is_date = (kinds >= DATE) & since_1900.to_numpy(zero_copy_only=False)
    timestamps = values.filter(is_date).cast(pa.timestamp("us")).to_numpy()
    serial_dates = (timestamps - np.datetime64("1899-12-30")) / np.timedelta64(1, "D")
    serial_dates -= timestamps < np.datetime64("1900-03-01")
    values = pc.replace_with_mask(
        values, is_date, pa.array(serial_dates).cast("string")
    )

    kinds = np.where((kinds >= DATE) & ~is_date, TEXT, kinds)
    opening_tags, closing_tags = (
        pa.array(tags).take(kinds) for tags in (_CELL_OPENINGS, _CELL_CLOSINGS)
    )
    return pc.binary_join_element_wise(opening_tags, values, closing_tags, "")


def _escape(found: re.Match[str]) -> str:
    return _ENTITIES.get(found[0]) or f"_x{ord(found[0]):04X}_"


def compress(xml: bytes, is_last: bool = False) -> CompressedChunk:
    """Compress XML into a raw DEFLATE chunk that can be concatenated with other chunks."""
    compressor = zlib.compressobj(level=1, wbits=-zlib.MAX_WBITS)
    flush_mode = zlib.Z_FINISH if is_last else zlib.Z_SYNC_FLUSH
    return CompressedChunk(
        compressor.compress(xml) + compressor.flush(flush_mode),
        len(xml),
        zlib.crc32(xml),
    )


def write_workbook(
    stream: BinaryIO, sheets: Iterable[tuple[str, Iterable[CompressedChunk]]]
) -> None:
    """Write a workbook from sheet names and their ordered, compressed :func:`rows_xml` chunks."""
    _write_archive(stream, _iter_archive_members(sheets))


def _iter_archive_members(
    sheets: Iterable[tuple[str, Iterable[CompressedChunk]]],
) -> Iterator[tuple[str, list[CompressedChunk]]]:
    header = compress(
        f"{_XML_DECLARATION}<worksheet {_MAIN_XMLNS}><sheetData>".encode()
    )
    footer = compress(b"</sheetData></worksheet>", is_last=True)
    parts, sheets_xml = {"styles.xml": "styles"}, ""
    for sheet_id, (name, chunks) in enumerate(sheets, start=1):
        parts[f"worksheets/sheet{sheet_id}.xml"] = "worksheet"
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
        yield f"xl/worksheets/sheet{sheet_id}.xml", [header, *chunks, footer]
    workbook_xml = f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    for part, xml in {
        "[Content_Types].xml": _content_types_xml(
            {"workbook.xml": "sheet.main", **parts}
        ),
        "_rels/.rels": _relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": _relationships_xml(parts),
        "xl/workbook.xml": workbook_xml,
        "xl/styles.xml": _STYLES_XML,
    }.items():
        yield part, [compress((_XML_DECLARATION + xml).encode(), is_last=True)]


def _write_archive(
    stream: BinaryIO, members: Iterable[tuple[str, list[CompressedChunk]]]
) -> None:
    """Write precompressed members as a ZIP archive, which ``zipfile`` does not support."""
    entries, position = [], 0
    for part, chunks in members:
        name = part.encode()
        checksum = 0
        size = 0
        compressed_size = 0
        for chunk in chunks:
            # CRC-32 is linear: extend the running CRC by the chunk's length, then XOR in its CRC.
            checksum = (
                zlib.crc32(bytes(chunk.size), checksum ^ _ZIP64_LIMIT)
                ^ _ZIP64_LIMIT
                ^ chunk.checksum
            )
            size = size + chunk.size
            compressed_size = compressed_size + len(chunk.deflated)
        version = 20
        sizes = (compressed_size, size)
        offset = position
        local_extra = b""
        central_extra = b""
        if max(size, compressed_size, position) >= _ZIP64_FROM:
            version = 45
            sizes = (_ZIP64_LIMIT, _ZIP64_LIMIT)
            offset = _ZIP64_LIMIT
            local_extra = struct.pack("<2H2Q", 1, 16, size, compressed_size)
            central_extra = struct.pack("<2H3Q", 1, 24, size, compressed_size, position)
        # No flags, DEFLATE, and a fixed date (1980-01-01) so task retries write identical bytes.
        common_fields = struct.pack(
            "<5H3LH", version, 0, 8, 0, 33, checksum, *sizes, len(name)
        )
        header = (
            b"PK\3\4"
            + common_fields
            + struct.pack("<H", len(local_extra))
            + name
            + local_extra
        )
        central_fields = struct.pack("<4H2L", len(central_extra), 0, 0, 0, 0, offset)
        entries.append(
            struct.pack("<4sH", b"PK\1\2", version)
            + common_fields
            + central_fields
            + name
            + central_extra
        )
        for data in (header, *(chunk.deflated for chunk in chunks)):
            stream.write(data)
        position += len(header) + compressed_size

    central_directory = b"".join(entries)
    stream.write(central_directory)
    end_record_fields = len(entries), len(entries), len(central_directory), position
    if position >= _ZIP64_FROM or len(entries) >= 0xFFFF:
        stream.write(
            struct.pack("<4sQ2H2L4Q", b"PK\6\6", 44, 45, 45, 0, 0, *end_record_fields)
        )
        stream.write(
            struct.pack("<4sLQL", b"PK\6\7", 0, position + len(central_directory), 1)
        )
        end_record_fields = 0xFFFF, 0xFFFF, _ZIP64_LIMIT, _ZIP64_LIMIT
    stream.write(struct.pack("<4s4H2LH", b"PK\5\6", 0, 0, *end_record_fields, 0))


def _content_types_xml(parts: dict[str, str]) -> str:
    overrides = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part, part_type in parts.items()
    )
    return (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
    )


def _relationships_xml(parts: dict[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{part_type}" Target="{part}"/>'
        for index, (part, part_type) in enumerate(parts.items())
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{relationships}</Relationships>'
