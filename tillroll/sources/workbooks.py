"""Excel workbooks (.xlsx) of invoice lines, decoded on the executors.

A workbook is a zip archive of XML parts. Each file is decoded where its bytes are, in a
``mapInArrow`` task, with the standard library's ``zipfile`` and a streaming XML parser,
so memory stays bounded by one sheet row at a time plus the shared-string table. Only
the first sheet counts: its first row is the header naming the eight export columns (in
any order) and every later row holding a cell is one invoice line. Files are
independent, so the work spreads across tasks by file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.runtime import ship_library
from tillroll.schema import HEADER_TO_COLUMN, RAW_COLUMNS

WORKBOOK_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("row_no", pa.int32()),
        ("invoice_no", pa.string()),
        ("stock_code", pa.string()),
        ("description", pa.string()),
        ("quantity", pa.int32()),
        ("invoice_date", pa.string()),
        ("unit_price", pa.float64()),
        ("customer_id", pa.float64()),
        ("country", pa.string()),
        ("error", pa.string()),
    ]
)

_MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_BATCH_ROWS = 8192
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as "C12"."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _serial_to_text(serial: float, date1904: bool) -> str | None:
    """A spreadsheet date serial as ``yyyy-MM-dd HH:mm:ss``, rounded to the second."""
    import datetime as dt
    import math

    if serial is None or math.isnan(serial) or math.isinf(serial):
        return None
    if date1904:
        base = dt.datetime(1904, 1, 1)
    elif serial < 60:
        # Serials before the fictitious 29 February 1900 count from 31 December 1899.
        base = dt.datetime(1899, 12, 31)
    else:
        base = dt.datetime(1899, 12, 30)
    try:
        value = base + dt.timedelta(seconds=round(serial * 86400))
    except OverflowError:
        return None
    return value.strftime("%Y-%m-%d %H:%M:%S")


def _iso_to_text(text: str) -> str:
    """An ISO 8601 date cell as ``yyyy-MM-dd HH:mm:ss``, rounded to the second; other text as given."""
    import datetime as dt

    try:
        return (dt.datetime.fromisoformat(text) + dt.timedelta(milliseconds=500)).strftime("%Y-%m-%d %H:%M:%S")
    except (ValueError, OverflowError):
        return text


def _number(text: str | None) -> float | None:
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def _integer_text(text: str) -> str:
    """Integer text of a numeric cell (``17000000`` for ``1.7E7``); other numbers as given."""
    from decimal import Decimal, InvalidOperation

    try:
        d = Decimal(text)
    except InvalidOperation:
        return text
    if d == d.to_integral_value():
        return str(int(d))
    return format(d.normalize(), "f")


def _first_sheet(z):
    """(date1904, path of the first sheet) of an open workbook archive."""
    import posixpath
    import xml.etree.ElementTree as ET

    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find(f"{_MAIN_NS}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    sheets = wb.find(f"{_MAIN_NS}sheets")
    first = sheets.find(f"{_MAIN_NS}sheet") if sheets is not None else None
    if first is None:
        return date1904, None
    rel_id = first.get(f"{_REL_NS}id")
    target = "worksheets/sheet1.xml"
    if "xl/_rels/workbook.xml.rels" in z.namelist():
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
    if target.startswith("/"):
        return date1904, target.lstrip("/")
    return date1904, posixpath.normpath(posixpath.join("xl", target))


def _text_of(el) -> str:
    """Text of a shared or inline string: its runs joined, without phonetic hints."""
    runs = el.findall(f"{_MAIN_NS}t") + el.findall(f"{_MAIN_NS}r/{_MAIN_NS}t")
    return "".join(t.text or "" for t in runs)


def _shared_strings(z) -> list[str]:
    """The shared-string table."""
    import xml.etree.ElementTree as ET

    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        with z.open("xl/sharedStrings.xml") as f:
            for _, el in ET.iterparse(f, events=("end",)):
                if el.tag == f"{_MAIN_NS}si":
                    shared.append(_text_of(el))
                    el.clear()
    return shared


def _sheet_rows(z, sheet_path: str, shared: list[str]):
    """Yield (row_no, {column index: (kind, text)}) for every row of a sheet.

    ``kind`` is "s" for text (shared, inline or formula strings), "d" for ISO dates and "n"
    or "b" for numbers and booleans. Empty and error cells have no text (None). A row
    without a number follows the one before it.
    """
    import xml.etree.ElementTree as ET

    row_no = 0
    with z.open(sheet_path) as f:
        for _, el in ET.iterparse(f, events=("end",)):
            if el.tag != f"{_MAIN_NS}row":
                continue
            row_no = int(el.get("r") or row_no + 1)
            cells = {}
            for pos, c in enumerate(el.iter(f"{_MAIN_NS}c")):
                ref = c.get("r")
                col = _column_index(ref) if ref else pos
                kind = c.get("t", "n")
                v = c.find(f"{_MAIN_NS}v")
                if kind == "inlineStr":
                    is_ = c.find(f"{_MAIN_NS}is")
                    text = _text_of(is_) if is_ is not None else None
                    kind = "s"
                elif kind == "s":
                    text = shared[int(v.text)] if v is not None and v.text is not None else None
                elif kind == "e":
                    text = None
                else:
                    text = v.text if v is not None else None
                    if kind == "str":
                        kind = "s"
                cells[col] = (kind, text or None)
            el.clear()
            yield row_no, cells


def _workbook_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Executor side: decode every workbook of the batches into invoice-line rows."""
    import io
    import zipfile
    import zlib
    from xml.etree.ElementTree import ParseError

    out: dict[str, list] = {f.name: [] for f in _ARROW_SCHEMA}

    def flush():
        batch = pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
        for v in out.values():
            v.clear()
        return batch

    for batch in batches:
        for file_name, body in zip(batch.column("file_name").to_pylist(), batch.column("body").to_pylist()):
            try:
                with zipfile.ZipFile(io.BytesIO(body)) as z:
                    if damaged := z.testzip():
                        raise zipfile.BadZipFile(f"damaged part {damaged}")
                    date1904, sheet_path = _first_sheet(z)
                    rows = _sheet_rows(z, sheet_path, _shared_strings(z)) if sheet_path else iter(())
                    yield from _emit(file_name, rows, date1904, out, flush)
            except (zipfile.BadZipFile, zlib.error, ParseError, ArithmeticError, LookupError, ValueError, EOFError, NotImplementedError) as e:
                for name, values in out.items():
                    values.append({"file_name": file_name, "error": f"{type(e).__name__}: {e}"}.get(name))
    if out["file_name"]:
        yield flush()


def _emit(file_name, rows, date1904, out, flush):
    """Append the data rows of one sheet to ``out``, yielding full batches."""
    columns: dict[int, str] | None = None
    for row_no, cells in rows:
        if columns is None:
            columns = {i: HEADER_TO_COLUMN[t] for i, (_, t) in cells.items() if t in HEADER_TO_COLUMN}
            continue
        if not cells:
            continue
        values = {c: None for c in RAW_COLUMNS}
        for i, (kind, text) in cells.items():
            col = columns.get(i)
            if col is None or text is None:
                continue
            numeric = kind in ("n", "b")
            if col in ("invoice_no", "stock_code", "description", "country"):
                values[col] = _integer_text(text) if numeric else text
            elif col == "invoice_date":
                values[col] = _serial_to_text(_number(text), date1904) if numeric else _iso_to_text(text) if kind == "d" else text
            elif col == "quantity":
                x = _number(text)
                values[col] = int(x) if x is not None and x == x and _INT_MIN <= x <= _INT_MAX else None
            else:
                values[col] = _number(text)
        out["file_name"].append(file_name)
        out["row_no"].append(row_no)
        out["error"].append(None)
        for c in RAW_COLUMNS:
            out[c].append(values[c])
        if len(out["file_name"]) >= _BATCH_ROWS:
            yield flush()


def decoded_workbooks(files: DataFrame) -> DataFrame:
    """The rows of ``read_workbooks`` with a column ``error``, null for invoice lines.

    A file that cannot be read adds one row with its name and the error, so one damaged
    workbook does not stop the others. Damaged archives give no lines; if only the sheet's
    markup is broken, the lines before the break are kept.
    """
    ship_library(files.sparkSession)
    return files.select("file_name", "body").mapInArrow(
        _workbook_rows, T.StructType([*WORKBOOK_ROWS_SCHEMA, T.StructField("error", T.StringType())])
    )


def read_workbooks(files: DataFrame) -> DataFrame:
    """Invoice lines of workbooks given as rows of (file_name, body).

    Output: file_name, row_no (sheet row number, the header being row 1) and the eight
    raw columns. Text cells keep their text; numeric invoice numbers and stock codes
    become integer text; date serials become ``yyyy-MM-dd HH:mm:ss`` text under the
    workbook's own date system (1900 or 1904), rounded to the second. Files that cannot
    be read are left out; ``decoded_workbooks`` names them.
    """
    return decoded_workbooks(files).where("error is null").drop("error")


def read_workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines of every ``.xlsx`` file under a folder (Spark's binaryFile source)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path").alias("file_name"), F.col("content").alias("body"))
    )
    return read_workbooks(files)
