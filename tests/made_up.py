"""Synthetic test tables with edge-case values and skewed keys.

All names, patients, lab results and corrupt files here are synthetic.
"""

from __future__ import annotations

import csv
import io
import random
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from tallyward.invoices.changes import CHANGE_SCHEMA
from tallyward.invoices.lines import LINE_COLUMNS, LINE_SCHEMA
from tallyward.transfusions.findings import RECORD_SCHEMA

SCHEMAS = {
    "invoice_lines": LINE_SCHEMA,
    "invoice_changes": CHANGE_SCHEMA,
    "invoice_extracts": "file_name string, written_at timestamp_ntz, csv_text string",
    "category_rules": "rule_id bigint, rule_set string, main_category_code string, "
    "min_tag bigint, max_tag bigint, category string",
    "transfusions": RECORD_SCHEMA,
    "hospitals": "hospital string, region_name string",
    "hospital_files": "file_name string, modified_at timestamp_ntz, file_bytes binary",
    "audit_rules": "rule_id bigint, rule_set string, product_terms array<string>, lab string, "
    "off_below double, off_above double, max_age_hours int",
}
SHEET_HEADER = [
    "Dosya No",
    "Kan Ürünü Cinsi",
    "Çıkış Tarihi",
    "Geçmiş",
    "Servis",
    "Ünite No",
]
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "04",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        "=1+1",
    ),
    *(
        "two\nlines",
        "cr\rlf\r\n",
        "İğüşçöı",
        "🛠",
        "～",
        "<a>&amp;",
        "_x0041_",
        "nan",
        "null",
    ),
    *("tab\tbell\x07", "#note", "x" * 2500),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_NUMBERS = [
    *(None, "", " ", "0", "-0", "+7", " 12.5 "),
    *("12,50", "1e3", ".5", "5.", "NaN", "3\n", "١٢"),
]
_TAGS = [None, "", "?", "1.0", "+1", " 25 ", "025", "-3", "9223372036854775808"]
_TIMES = [
    *(
        None,
        "",
        "yok",
        "2013-02-30",
        "31.4.2013",
        "2013-3-1",
        "1.3.13",
        "2013-03-10T02:30",
    ),
    *("2013-03-10 02:30", " 10.3.2013 2:30:59 ", "2013-03-10 25:00", "2013-03-10 1:5"),
    *(
        "29.02.2012",
        "1900-01-01",
        "2099-12-31",
        "1.1.1500",
        "2013-01-01\n",
        "2013-01-01  10:00",
    ),
]
_CODES = [
    None,
    "",
    "4",
    "04 ",
    "04",
    "04",
    "44",
    "45",
    "102",
    "103",
    "106",
    "113",
    "115",
    "147",
]
_PRODUCTS = [
    *(
        None,
        "",
        "  ",
        "Eritrosit",
        "Eritrosit",
        "Eritrosit",
        "ERİTROSİT",
        "Eritrsit",
        "Tam Kan",
    ),
    *("Trombosit (PLT)", "aferez plt", "Aferez PLT", "Plazma", "Plasma"),
    "Eritrosit + Plazma + PLT",
]
_HOSPITALS = [
    "merkez",
    "Merkez",
    "merkez ",
    "007",
    "",
    "şehir no.2",
    "a/b=c%20",
    "_gizli",
]
_RESULTS = [
    *(
        "HGB = 10",
        "HGB = 10.1",
        "HGB = 7,5",
        "HGB=9",
        "hgb = 12",
        "HGB bekleniyor",
        "HGB = ",
    ),
    *(
        "PLT = 100",
        "PLT = 100.5",
        "PLT = 18",
        "INR = 1.5",
        "INR = 1.49",
        "INR = 2,1",
        "INR = 1.",
    ),
    *("aPTT = 30", "SGPT = 40", "PT = 14.3,5", "PT = 15,5", "Ca++ (i) = 1.2"),
    *("HGB = ٩", "xHGB = 8"),
]


def make_invoice_line(line_id: int, **overrides: object) -> dict[str, object]:
    """Build a raw invoice line, defaulting unspecified columns to null."""
    return {**dict.fromkeys(LINE_COLUMNS), "line_id": line_id, **overrides}


def make_workbook(
    rows_xml: str, strings_xml: str = "", styles_xml: str = "", workbook_xml: str = ""
) -> bytes:
    """Build a workbook with ``rows_xml`` in its first sheet, stored after an empty second sheet."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def make_rels_xml(*relationships: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{index}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(relationships)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{entries}</Relationships>'

    parts = {
        "_rels/.rels": make_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{workbook_xml}<sheets>'
        '<sheet name="a" sheetId="2" r:id="r1"/><sheet name="b" sheetId="1" r:id="r0"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": make_rels_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData>"
        "</worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{strings_xml}</sst>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles_xml}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_text_rows_xml(rows: Sequence[Sequence[str | None]]) -> str:
    """Serialize rows to worksheet XML, writing every value as an inline string."""

    def make_cell_xml(text: str | None) -> str:
        if text is None:
            return "<c/>"
        return (
            f'<c t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all eight tables as Parquet; omitted tables are empty. Rows are dicts or tuples."""
    for name, ddl in SCHEMAS.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns})
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], schema)
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate all eight tables with skewed keys.

    One session has a third of the invoice lines, and one patient a third of the transfusions.
    """
    rng = random.Random(seed)
    lines = [
        _generate_invoice_line(rng, line_id)
        for line_id in rng.sample(range(-50, 9000), 4500)
    ]
    lines += [
        {**rng.choice(lines[:40]), "line_id": 2**62 + offset} for offset in range(60)
    ]
    changes = [
        {
            **_generate_invoice_line(
                rng, rng.choice([lines[0]["line_id"], rng.randrange(400)])
            ),
            "change_id": change_id,
            "change_type": rng.choice("IUDDd"),
            "changed_at": datetime(2014, 1, rng.randint(1, 3)),
        }
        for change_id in rng.sample(range(-20, 900), 400)
    ]
    records = [_generate_transfusion_record(rng) for _ in range(3600)]
    return {
        "invoice_lines": lines,
        "invoice_changes": changes + changes[:30],
        "invoice_extracts": _generate_invoice_extracts(rng, lines),
        "category_rules": [
            (1, "flat", "04", None, None, "FEES"),
            (5, "flat", "04", 10, 60, "PROFESSIONAL"),
            (3, "flat", "04", 25, None, "HOMEBUILD"),
            (7, "tiers", "102", None, 10, "basic v1.0"),
            (8, "tiers", "102", 60, 10, "NEVER"),
            (9, "tiers", "", None, None, "EMPTY"),
            (2, "unused", "999", None, None, "GARDEN"),
        ],
        "transfusions": records + records[:50],
        "hospitals": [
            ("merkez", "Ege"),
            ("007", None),
            ("şehir no.2", "Ege"),
            ("sessiz", ""),
        ],
        "hospital_files": _generate_hospital_files(records),
        "audit_rules": [
            (1, "strict", ["ritrosit", "Erit", None], "HGB", None, 8.0, 6),
            (2, "strict", ["(PLT)", "+"], "PLT", 20.0, 100.0, None),
            (3, "odd", [""], "Ca++ (i)", 1.3, None, 2_000_000),
            (4, "odd", [], "INR", 1.5, None, 24),
            (5, "odd", ["a", "Tam Kanı"], "PT", None, None, 0),
        ],
    }


def _generate_invoice_line(rng: random.Random, line_id: int) -> dict[str, object]:
    def sample_value(typical: object, edge_cases: Sequence[object]) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.15 else typical

    def sample_price() -> object:
        return sample_value(f"{rng.randint(-3000, 20000) / 1000:.3f}", _NUMBERS)

    customer_id = rng.randrange(260)
    day = datetime(2012, 11, 1) + timedelta(days=rng.randrange(430))
    booked_at_edge_cases = [
        None,
        datetime(2012, 12, 12),
        datetime(2013, 3, 10, 2, 30, 0, 120000),
    ]
    customerno = sample_value(
        f"{customer_id:03d}", [None, "", "1", "12", "nan", "🛠", "～"]
    )
    date_tag = sample_value(str(rng.randint(1, 3)), [None, "", "nan", "23"])
    if rng.random() < 1 / 3:
        customerno, date_tag = "000", "1"
    is_regular = customerno == f"{customer_id:03d}"
    return make_invoice_line(
        line_id,
        invoiceno=sample_value(
            f"F{rng.randrange(900)}", [None, "", "F" * 20, "F" * 21, "ş" * 20]
        ),
        booked_at=sample_value(
            day + timedelta(hours=rng.randrange(3)), booked_at_edge_cases
        ),
        customerno=customerno,
        date_tag=date_tag,
        main_category_code=rng.choice(_CODES),
        price_tag=sample_value(
            rng.choice(["1", "9", "10", "24", "25", "60", "61", "70", "100"]), _TAGS
        ),
        payment_tag=sample_value(
            rng.choice("PPPPN"), [None, "", "p", "P ", "M", "S", "X"]
        ),
        revenue=sample_price(),
        price_no_discount=sample_price(),
        enter_date=sample_value(f"{day:%Y-%m-%d %H:%M:%S}", _TIMES),
        leave_date=sample_value(
            f"{day + timedelta(days=rng.randint(-2, 70)):%d.%m.%Y}", _TIMES
        ),
        birth_date=sample_value(f"{1950 + customer_id // 40}-05-06", _TIMES),
        state=sample_value(
            rng.choice(["North", "South"]), [None, "", "north", "North "]
        ),
        gender=sample_value("FM"[customer_id % 2], [None, "", "f"]),
        store_code=sample_value(
            f"0{rng.randrange(4)}", [None, "", "1", "a/b", "A/B", "unknown"]
        ),
        store_name=rng.choice([None, "Aadvark", "Aadvark Outlet", "aadvark"]),
        name_surname=f"Name {customer_id + rng.randrange(2)}" if is_regular else None,
        seller_name=sample_value(
            rng.choice(["Seller A", "Seller B"]), EDGE_CASE_STRINGS
        ),
    )


def _generate_transfusion_record(rng: random.Random) -> tuple:
    issued_at = datetime(2021, 2, 20) + timedelta(
        hours=6 * rng.randrange(1200), minutes=150
    )

    def generate_history_entry() -> str:
        measured_at = issued_at - timedelta(
            hours=rng.choice([-1, 0, 6, 12, 24, 24.02, 48, 200])
        )
        bad_timestamps = [
            "",
            "30.02.2021 10:00",
            "1.2.21 10:00",
            "9.1.2.2021 10:00",
            "1.2.2021 10:000",
        ]
        timestamp = (
            rng.choice(bad_timestamps)
            if rng.random() < 0.2
            else f"{measured_at:%d.%m.%Y %H:%M}"
        )
        return f"{timestamp} " + ", ".join(rng.sample(_RESULTS, rng.randint(1, 3)))

    history = rng.choice(["\n", " ", ""]).join(
        generate_history_entry() for _ in range(rng.randrange(4))
    )
    patient_key = rng.choice(_HOSPITALS), rng.choice(
        [None, "", " ", "1", "01", "1 ", *"23456789"]
    )
    issued_at_strings = [f"{issued_at:%d.%m.%Y %H:%M}"] * 6 + [
        f"{issued_at:%Y-%m-%d %H:%M}:01",
        rng.choice(_TIMES),
    ]
    return (
        *(("merkez", "0") if rng.random() < 1 / 3 else patient_key),
        rng.choice(_PRODUCTS),
        rng.choice(issued_at_strings),
        history if rng.random() < 0.95 else None,
        rng.choice([None, "", "Acil", "Çocuk"]),
        rng.choice([None, f"U{rng.randrange(5000)}"]),
        issued_at + timedelta(days=rng.choice([0, 1, 45])),
    )


def _generate_invoice_extracts(rng: random.Random, lines: list[dict]) -> list[tuple]:
    files = {"empty.csv": "", "header only.csv": "LINE_ID,REVENUE\r\n"}
    for index, line_ending in enumerate(["\n", "\r\n", "\r\r\n", "\r", "\n\n"]):
        columns = rng.sample(LINE_COLUMNS, len(LINE_COLUMNS) - index)
        staged = [
            *rng.sample(lines[:150], 60),
            *(_generate_invoice_line(rng, line_id) for line_id in range(15)),
        ]
        staged += [
            {**lines[0], "line_id": bad_id}
            for bad_id in (None, "x", "+5", " 5", "9" * 19)
        ]
        rows = [
            [name.upper() for name in columns],
            *([row[n] for n in columns] for row in staged),
        ]
        rows += [rows[1][:3], [*rows[1], "surplus"], rows[1]]
        text = "\n" * (index % 2)
        for row in rows:
            buffer = io.StringIO()
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(row)
            text += buffer.getvalue().removesuffix("\r\n") + line_ending
        files[f"çıktı {index}+%41.csv"] = text + rng.choice(["", '7,"cut\noff'])
    files["unfinished.csv.tmp"] = files["LOUD.CSV"] = files["_first.csv"] = text
    files["x 2013-01-01 10:30.csv"] = 'LINE_ID,STATE\n1,5" pipe\n2,"ok"ay\n003,3" nail'
    return [
        (name, datetime(2014, 1, 1 + len(name) % 3), text)
        for name, text in files.items()
    ]


def _generate_hospital_files(records: list[tuple]) -> list[tuple]:
    def make_xlsx(start: int, stop: int, columns: Sequence[int] = range(6)) -> bytes:
        rows = [SHEET_HEADER, *(record[1:7] for record in records[start:stop])]
        return make_workbook(
            make_text_rows_xml([[row[column] for column in columns] for row in rows])
        )

    files = {
        "sivas.xlsx": make_xlsx(0, 60),
        "şehir no.2 [a]+%41.xlsx": make_xlsx(60, 100, [3, 2, 1, 0]),
        "twice.xls.xlsx": make_xlsx(100, 120, [4, 0, 1, 2, 3, 0]),
        "_gizli.xlsx": make_xlsx(120, 130),
        ".saklı.xlsx": make_xlsx(130, 135),
        "b 10:30.xlsx": make_xlsx(135, 140),
        "old 10:30.xls": b"legacy",
        "header only.xlsx": make_xlsx(0, 0),
        "no history.xlsx": make_xlsx(0, 5, [0, 1, 2]),
        "blank.xlsx": make_workbook(""),
        "cut off.xlsx": make_xlsx(0, 60)[:900],
        "zero bytes.xlsx": b"",
        "~$sivas.xlsx": b"lock",
        "old.xls": make_xlsx(0, 5),
        "LOUD.XLSX": make_xlsx(0, 5),
        "notes.txt": b"notes",
    }
    return [
        (name, datetime(2022, 1, 1) + timedelta(days=30 * index), content)
        for index, (name, content) in enumerate(files.items())
    ]
