"""CSV and workbook sources: parsing rules, round trips and rejected input."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from tests.compare import normal, sort_key, spark_rows
from tillroll.schema import SOURCE_HEADERS
from tillroll.sources import workbooks
from tillroll.sources.tables import read_invoice_lines, table_path

HEADER = ",".join(SOURCE_HEADERS)


def _files(spark, items):
    return spark.createDataFrame(items, "file_name string, body string")


def _xlsx(sheet_rows, date1904=False, shared=()):
    """A minimal workbook: a data sheet (cells given as XML) and a Notes sheet."""
    def row_xml(r, cells):
        return f'<row r="{r}">' + "".join(cells) + "</row>"

    sheet = (
        '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        "<sheetData>" + "".join(row_xml(r, cells) for r, cells in sheet_rows) + "</sheetData></worksheet>"
    )
    notes = (
        '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        '<sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>not data</t></is></c></row></sheetData></worksheet>'
    )
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    wb = (
        '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'{pr}<sheets><sheet name="Sales" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rels = (
        '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/notes.xml"/>'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/data.xml"/></Relationships>'
    )
    sst = (
        '<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/data.xml", sheet)
        z.writestr("xl/worksheets/notes.xml", notes)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def _s(ref, i):
    return f'<c r="{ref}" t="s"><v>{i}</v></c>'


def _n(ref, v):
    return f'<c r="{ref}"><v>{v}</v></c>'


def _t(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'


def test_workbooks_decode_cells(spark):
    shared = ["InvoiceNo", "Description", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID",
              "Country", "MUG, RED", "United Kingdom"]
    # Header in its own column order: InvoiceNo, Description, StockCode, ...
    header = (1, [_s(f"{c}1", i) for c, i in zip("ABCDEFGH", range(8))])
    rows = [
        header,
        (2, [_n("A2", "536365"), _s("B2", 8), _n("C2", "85123"), _n("D2", "6"), _n("E2", "45294.5612962963"),
             _n("F2", "2.55"), _n("G2", "17850"), _s("H2", 9)]),
        (3, [_t("A3", "C536379"), _t("C3", "85099B"), _n("D3", "-1"), _n("F3", "0.85")]),
        (5, [_n("A5", "536366")]),
    ]
    wb1900 = _xlsx(rows, shared=shared)
    wb1904 = _xlsx([header, (2, [_n("A2", "1"), _n("E2", "0.5")])], date1904=True, shared=shared)
    files = spark.createDataFrame([("a.xlsx", wb1900), ("b.xlsx", wb1904)], "file_name string, body binary")
    got = spark_rows(workbooks.read_workbooks(files))
    expected = sorted(
        [
            ("a.xlsx", 2, "536365", "85123", "MUG, RED", 6, "2024-01-03 13:28:16", 2.55, 17850.0, "United Kingdom"),
            ("a.xlsx", 3, "C536379", "85099B", None, -1, None, 0.85, None, None),
            ("a.xlsx", 5, "536366", None, None, None, None, None, None, None),
            ("b.xlsx", 2, "1", None, None, None, "1904-01-01 12:00:00", None, None, None),
        ],
        key=sort_key,
    )
    assert got == [tuple(normal(v) for v in r) for r in expected]


def test_damaged_workbooks_empty_cells_and_phonetic_text(spark):
    header = (1, [_t("A1", "InvoiceNo"), _t("B1", "Description")])
    phonetic = '<c r="B3" t="inlineStr"><is><r><t>tea</t></r><r><t> cup</t></r><rPh sb="0" eb="1"><t>hint</t></rPh></is></c>'
    good = _xlsx([header, (2, ['<c r="A2"/>', '<c r="B2"/>']), (3, [phonetic]), (4, [])])
    # The second and third files are damaged on purpose.
    files = [("a.xlsx", good), ("b.xlsx", good[: len(good) // 2]), ("c.xlsx", b"no archive")]
    df = spark.createDataFrame(files, "file_name string, body binary")
    got = workbooks.decoded_workbooks(df).select("file_name", "row_no", "description", F.col("error").isNull()).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("a.xlsx", 2, None, True), ("a.xlsx", 3, "tea cup", True), ("b.xlsx", None, None, False), ("c.xlsx", None, None, False)
    ]
    assert workbooks.read_workbooks(df).count() == 2


def test_workbook_table_decodes_every_file(spark, sf_small):
    files = spark.read.parquet(table_path(sf_small, "workbook_files"))
    rows = workbooks.read_workbooks(files)
    assert rows.count() > 0
    assert rows.where(F.col("row_no") < 2).count() == 0
    keys = rows.groupBy("file_name", "row_no").count().where("count > 1")
    assert keys.count() == 0


def test_workbook_folder_matches_workbook_table(spark, sf_small, scratch):
    import os

    table = spark.read.parquet(table_path(sf_small, "workbook_files"))
    os.makedirs(f"{scratch}/books/sub")
    for i, row in enumerate(table.collect()):
        with open(f"{scratch}/books/sub/book{i}.xlsx", "wb") as f:
            f.write(row["body"])
    from_folder = workbooks.read_workbook_folder(spark, f"{scratch}/books").drop("file_name")
    from_table = workbooks.read_workbooks(table).drop("file_name")
    assert spark_rows(from_folder) == spark_rows(from_table)


def test_workbook_rows_without_numbers_and_iso_dates(spark):
    """Rows count on from the last known number; date cells get the text form of all dates."""
    header = [_t("A1", "InvoiceNo"), _t("B1", "InvoiceDate")]
    dates = ["2024-01-05T08:26:00", "2024-01-05", "2024-01-05T08:26:59.7Z", "soon"]
    rows = [("1", header)] + [("9" if i == 2 else "", [_t("A2", "7"), f'<c t="d"><v>{d}</v></c>']) for i, d in enumerate(dates)]
    files = spark.createDataFrame([("a.xlsx", bytearray(_xlsx(rows)))], "file_name string, body binary")
    found = workbooks.read_workbooks(files).orderBy("row_no").collect()
    assert [(r.row_no, r.invoice_date) for r in found] == [
        (2, "2024-01-05 08:26:00"),
        (3, "2024-01-05 00:00:00"),
        (9, "2024-01-05 08:27:00"),
        (10, "soon"),
    ]
