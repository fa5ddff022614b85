"""Test workbook reading and writing. All sheets, valid or corrupt, are synthetic."""

import io
import tracemalloc
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, when

from tallyward.plans.audit_reports import load_workbooks
from tallyward.sources import workbooks, xlsx
from tallyward.sources.filesystem import SharedPath, task_output
from tallyward.sources.workbooks import (
    data_row,
    header_row,
    read_first_sheets,
    write_group_workbooks,
    write_sheets,
)
from tallyward.sources.xlsx.reading import read_first_sheet
from tallyward.sources.xlsx.writing import compress, rows_xml, write_workbook
from tallyward.transfusions.queries import workbook_folder_inventory
from tests.brute_force import read_workbook_contents
from tests.made_up import SHEET_HEADER, make_text_rows_xml, make_workbook
from tests.support import (
    assert_same_rows,
    open_workbook,
    split_header_and_rows,
    unpack_files,
)

STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)
FRAGMENTS = st.text(min_size=1) | st.sampled_from(
    ["_", "_x", "x", "005F", "000D", "\r", "\0", "&"]
)
STRINGS = "<si><r><t>Eri</t></r><r><rPr/><t>trosit </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"


@pytest.mark.parametrize(
    ("cell", "text", "kind"),
    [
        ('t="s"><v>0</v>', "Eritrosit ", xlsx.TEXT),
        (
            't="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is>',
            "a\rb_x0041_",
            xlsx.TEXT,
        ),
        ('t="str"><f>A1</f><v>007</v>', "007", xlsx.TEXT),
        ('t="b"><v>0</v>', "0", xlsx.BOOLEAN),
        ("><v>10243.0</v>", "10243", xlsx.NUMBER),
        ("><v>1.0243E4</v>", "10243", xlsx.NUMBER),
        ("><v>7.4000000000000004</v>", "7.4", xlsx.NUMBER),
        ('s="3"><v>44230</v>', "44230", xlsx.NUMBER),
        ('s="2"><v>44230</v>', "2021-02-03 00:00:00", xlsx.TIME),
        ('s="1"><v>44230.416666660</v>', "2021-02-03 10:00:00", xlsx.TIME),
        ('s="1"><v>1</v>', "1900-01-01 00:00:00", xlsx.TIME),
        ('t="d"><v>2021-02-03T09:59:59.6</v>', "2021-02-03 10:00:00", xlsx.TIME),
    ],
)
def test_cells_are_decoded(cell, text, kind):
    rows = (
        f'<row r="2"><c t="s"><v>1</v></c></row><row r="7"><c r="AB7" {cell}</c></row>'
    )
    assert list(read_first_sheet(make_workbook(rows, STRINGS, STYLES))) == [
        (7, {27: (text, kind)})
    ]


def test_supports_1904_date_system():
    rows = '<row><c s="1"><v>1.5</v></c></row>'
    setting = '<workbookPr date1904="1"/>'
    [(_, cells)] = read_first_sheet(make_workbook(rows, "", STYLES, setting))
    assert cells == {0: ("1904-01-02 12:00:00", xlsx.TIME)}


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS, min_size=1).map("".join), min_size=1, max_size=30))
def test_arbitrary_text_round_trips(texts):
    row = rows_xml(
        pa.array([1]), pa.array([texts]), pa.array([[xlsx.TEXT] * len(texts)])
    )
    content = io.BytesIO()
    write_workbook(content, [("sheet", [compress(row[0].as_py().encode())])])
    [(_, cells)] = read_first_sheet(content.getvalue())
    assert [text for text, _ in cells.values()] == texts


def test_isolated_cell_in_last_column_does_not_add_empty_columns(spark):
    rows = '<row><c><v>1</v></c></row><row><c r="XFD2"><v>2</v></c></row>'
    columns = ["file_name", "size_bytes", "file_bytes"]
    files = spark.createDataFrame(
        [("a.xlsx", len(make_workbook(rows)), make_workbook(rows))], columns
    )
    assert_same_rows(
        read_first_sheets(files).select("texts"), [(["1", None],), ([None, "2"],)]
    )


def test_task_output_is_atomic_and_idempotent_on_retry(spark, tmp_path):
    folder = str(SharedPath(spark, tmp_path))
    with pytest.raises(SystemExit), task_output(folder, "report.xlsx") as stream:
        stream.write(b"half")
        raise SystemExit
    assert not list(tmp_path.glob("*.xlsx"))
    for _ in range(2):
        with task_output(folder, "report.xlsx") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("*.xlsx")] == [b"whole"]


def test_inventory_reports_status_for_every_file(spark, data_dir):
    assert_same_rows(
        workbook_folder_inventory(spark, data_dir), read_workbook_contents(data_dir)[0]
    )


def test_loads_folder_into_single_table(spark, data_dir, tmp_path):
    folder = unpack_files(data_dir, "hospital_files", tmp_path / "in")
    result = load_workbooks(spark, folder, tmp_path / "out")
    inventory, records = read_workbook_contents(data_dir)
    assert_same_rows(result.clean, records)
    assert_same_rows(
        result.quarantine.filter("reason <> ''").select("file_name", "status"),
        [(name, status) for name, _, status, *_ in inventory if status != "ok"],
    )


def test_large_files_are_not_rejected_for_size_alone(spark, tmp_path):
    """ZIP archives are read from the end, so use 3 GB sparse files with the content at the end."""
    (tmp_path / "in").mkdir()
    valid_workbook = make_workbook(make_text_rows_xml([SHEET_HEADER, ["7"]]))
    for name, content in {
        "film.mov": b"x",
        "junk.xlsx": b"x",
        "huge.xlsx": valid_workbook,
    }.items():
        with (tmp_path / "in" / name).open("wb") as sparse_file:
            sparse_file.seek(3 * 10**9 - len(content))
            sparse_file.write(content)
    result = load_workbooks(spark, str(tmp_path / "in"), tmp_path / "out")
    assert_same_rows(result.clean.select("hospital", "patient_id"), [("huge", "7")])
    expected = [("ignored", 3 * 10**9), ("unreadable", 3 * 10**9)]
    assert_same_rows(result.quarantine.select("status", "size_bytes"), expected)


def test_large_group_is_split_across_sheets_and_workbooks(spark, tmp_path):
    df = spark.range(9).withColumn("store", when(col("id") < 7, "a/b"))
    written_files = write_group_workbooks(
        df, tmp_path, "store", ["id"], 3, sheets_per_workbook=2
    )
    second, first, null_group = (
        open_workbook(file) for file in sorted(tmp_path.glob("*.xlsx"))
    )
    ids = {
        name: [row[0] for row in split_header_and_rows(sheet)[1]]
        for name, sheet in (first | second).items()
    }
    assert ids == {"sheet1": [0, 1, 2], "sheet2": [3, 4, 5], "sheet3": [6]}
    assert split_header_and_rows(null_group["sheet1"]) == (
        ["id", "store"],
        [(7, None), (8, None)],
    )
    manifest = spark.read.parquet(f"{tmp_path}/manifest")
    assert_same_rows(manifest.select("data_rows"), zip([1, 2, 3, 3]))
    assert_same_rows(written_files.select("data_rows"), zip([1, 2, 6]))


def test_multi_sheet_group_is_written_to_one_workbook_by_default(spark, tmp_path):
    df = spark.range(17).withColumn("store", lit("a"))
    [(name, data_rows)] = write_group_workbooks(
        df, tmp_path, "store", ["id"], 1
    ).collect()
    assert data_rows == len(open_workbook(tmp_path / name)) == 17


def test_writes_complete_ordered_sheets_from_shuffled_rows(spark, tmp_path):
    df = spark.range(300).withColumn("sheet_no", col("id") % 2)
    schema = df.drop("sheet_no").schema
    headers = spark.range(2).select(col("id").alias("sheet_no"), *header_row(["id"]))
    data = df.select("sheet_no", *data_row(floor(col("id") / 2) + 1, schema))
    name_columns = {
        "file_name": lit("one.xlsx"),
        "sheet_name": col("sheet_no").cast("string"),
    }
    write_sheets(
        headers.union(data).withColumns(name_columns).repartition(5, "texts"), tmp_path
    )
    sheets = {
        name: split_header_and_rows(sheet)
        for name, sheet in open_workbook(tmp_path / "one.xlsx").items()
    }
    assert sheets == {str(n): (["id"], list(zip(range(n, 300, 2)))) for n in range(2)}


def test_sheet_above_zip64_threshold_round_trips(monkeypatch):
    monkeypatch.setattr("tallyward.sources.xlsx.writing._ZIP64_FROM", 1000)
    chunks = (
        compress(f'<row r="{n}"><c><v>{n}</v></c></row>'.encode()) for n in range(1, 51)
    )
    content = io.BytesIO()
    write_workbook(content, [("long", chunks)])
    rows = list(read_first_sheet(content.getvalue()))
    assert rows == [(n, {0: (str(n), xlsx.NUMBER)}) for n in range(1, 51)]


@pytest.mark.parametrize("zip64_from", [1000, 2**31])
def test_java_reads_archive_via_central_directory_and_as_stream(
    spark, tmp_path, monkeypatch, zip64_from
):
    monkeypatch.setattr("tallyward.sources.xlsx.writing._ZIP64_FROM", zip64_from)
    path = str(tmp_path / "a.xlsx")
    java = spark._jvm.java
    with open(path, "wb") as stream:
        write_workbook(
            stream, [(name, [compress(b"<row/>" * 500)] * 3) for name in "ab"]
        )
    zip_file = java.util.zip.ZipFile(path)
    zip_stream = java.util.zip.ZipInputStream(java.io.FileInputStream(path))
    row_counts = []
    while entry := zip_stream.getNextEntry():
        content = zip_stream.readAllBytes()
        central_entry = zip_file.getEntry(entry.getName())
        assert (
            content
            == java.io.DataInputStream(
                zip_file.getInputStream(central_entry)
            ).readAllBytes()
        )
        row_counts.append(content.count(b"<row/>"))
    assert row_counts == [1500, 1500, 0, 0, 0, 0, 0]


def test_streaming_decode_matches_buffered_decode_with_less_memory(monkeypatch):
    content = make_workbook(
        make_text_rows_xml(
            [[f"{row}-{n}" * 20 for n in range(8)] for row in range(3000)]
        )
    )

    def profile_decode():
        tracemalloc.start()
        row_hashes = [
            hash(repr(row)) for row in workbooks._decode_file("a.xlsx", 1, content)
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return row_hashes, peak_bytes

    buffered, buffered_peak = profile_decode()
    monkeypatch.setattr(workbooks, "_HELD_CELLS", 100)
    streamed, streamed_peak = profile_decode()
    assert streamed == buffered and len(buffered) == 3000
    assert streamed_peak < buffered_peak / 4


def test_corrupt_cell_at_end_of_large_sheet_rejects_all_rows(monkeypatch):
    monkeypatch.setattr(workbooks, "_HELD_CELLS", 2)
    content = make_workbook(
        "<row><c><v>1</v></c></row>" * 9 + "<row><c><v>one</v></c></row>"
    )
    [(_, _, error, header, data_rows, *_)] = workbooks._decode_file(
        "a.xlsx", 1, content
    )
    assert error and (header, data_rows) == ([], 0)
