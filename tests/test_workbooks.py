"""Spreadsheet exports decode to exactly the rows of the Parquet exports."""

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from spendgrid.sources.tables import read_billing, read_billing_exports
from spendgrid.sources.workbooks import sheet_frame

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
EPOCH = dt.datetime(1899, 12, 30)


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_workbook(columns, rows) -> bytes:
    """A minimal .xlsx: header as inline strings, text as shared strings, dates as serial numbers."""
    strings, index = [], {}

    def shared(text):
        if text not in index:
            index[text] = len(strings)
            strings.append(text)
        return index[text]

    lines = ['<row r="1">' + "".join(
        f'<c r="{_col(i)}1" t="inlineStr"><is><t>{escape(c)}</t></is></c>' for i, c in enumerate(columns)) + "</row>"]
    for n, row in enumerate(rows, start=2):
        cells = []
        for i, v in enumerate(row):
            ref = f"{_col(i)}{n}"
            if v is None:
                continue
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                serial = (v - EPOCH) / dt.timedelta(days=1)
                cells.append(f'<c r="{ref}"><v>{serial!r}</v></c>')
            elif isinstance(v, dt.datetime):
                cells.append(f'<c r="{ref}" t="s"><v>{shared(v.isoformat())}</v></c>')
            elif isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="s"><v>{shared(v)}</v></c>')
        lines.append(f'<row r="{n}">' + "".join(cells) + "</row>")
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(lines)}</sheetData></worksheet>'
    sst = f'<sst xmlns="{MAIN}">' + "".join(
        f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings) + "</sst>"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    workbook = (f'<workbook xmlns="{MAIN}" xmlns:r="{rel}"><sheets>'
                '<sheet name="cur" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def test_workbooks_decode_to_the_same_rows(spark, small, tmp_path):
    raw = read_billing(spark, small)
    cols = raw.columns
    for i, provider in enumerate(["AWS", "Azure"]):
        part = raw.where(F.col("provider") == provider).collect()
        rows = [[r[c] for c in cols] for r in part]
        (tmp_path / f"export-{i}.xlsx").write_bytes(write_workbook(cols, rows))
    rest = raw.where(F.col("provider").isNull() | ~F.col("provider").isin("AWS", "Azure")).collect()
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "export-odd.xlsx").write_bytes(write_workbook(cols, [[r[c] for c in cols] for r in rest]))
    got = read_billing_exports(spark, str(tmp_path), "xlsx")
    assert got.count() == raw.count()
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0


def test_missing_columns_are_null_and_blank_rows_skipped():
    content = write_workbook(["resource_id", "cost_usd"], [["i-1", 2.5], [None, None], ["i-2", None]])
    frame = sheet_frame(content)
    assert list(frame["resource_id"]) == ["i-1", "i-2"]
    assert frame["provider"].isna().all() and frame["cost_usd"].iloc[0] == 2.5
