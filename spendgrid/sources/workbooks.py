"""Billing exports delivered as spreadsheet workbooks (.xlsx), decoded in parallel.

Each workbook is one input row of Spark's ``binaryFile`` source; ``mapInPandas``
decodes the first worksheet of every file in the task that reads it, so many
export files load in parallel. Only the parts of the format an export uses are
read: shared and inline strings, numbers, booleans and date serials; the first
row holds the column names.
"""

from __future__ import annotations

import datetime as dt
import io
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendgrid.schema import RAW_BILLING_SCHEMA

# Ship this module's code with the tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first worksheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def read_sheet(content: bytes) -> list[list]:
    """Cell values of the first worksheet, row by row (strings, floats, booleans or None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        sheet = ElementTree.fromstring(z.read(_first_sheet(z)))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, object] = {}
        for i, cell in enumerate(row.findall("m:c", _NS)):
            ref, kind = cell.get("r"), cell.get("t", "n")
            col = _column_index(ref) if ref else i
            v = cell.find("m:v", _NS)
            if kind == "inlineStr":
                values[col] = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
            elif v is None or v.text is None:
                values[col] = None
            elif kind == "s":
                values[col] = strings[int(v.text)]
            elif kind in ("str", "e"):
                values[col] = v.text
            elif kind == "b":
                values[col] = v.text == "1"
            else:
                values[col] = float(v.text)
        width = max(values) + 1 if values else 0
        rows.append([values.get(c) for c in range(width)])
    return rows


def _timestamp(v):
    if v is None or v == "":
        return None
    if isinstance(v, float):
        return _EXCEL_EPOCH + dt.timedelta(days=v)
    return pd.Timestamp(v).to_pydatetime()


def _convert(values: list, field: T.StructField):
    t = field.dataType
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        out = pd.to_datetime(pd.Series([_timestamp(v) for v in values], dtype="object"))
        if isinstance(t, T.TimestampType):
            out = out.dt.tz_localize("UTC") if out.dt.tz is None else out.dt.tz_convert("UTC")
        else:
            out = out.dt.tz_localize(None) if out.dt.tz is not None else out
        return out
    if isinstance(t, (T.LongType, T.IntegerType)):
        return pd.array([None if v in (None, "") else int(float(v)) for v in values],
                        dtype="Int64" if isinstance(t, T.LongType) else "Int32")
    if isinstance(t, T.DoubleType):
        return pd.to_numeric(pd.Series([None if v in (None, "") else v for v in values], dtype="object"),
                             errors="coerce").astype("float64")
    return pd.Series([None if v is None else (v if isinstance(v, str) else _text(v)) for v in values], dtype="object")


def _text(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def sheet_frame(content: bytes, schema: T.StructType = RAW_BILLING_SCHEMA) -> pd.DataFrame:
    """The first worksheet as a frame with the columns and types of ``schema`` (missing columns null)."""
    rows = read_sheet(content)
    if not rows:
        return pd.DataFrame({f.name: pd.Series([], dtype="object") for f in schema.fields})
    header = [None if h is None else str(h).strip() for h in rows[0]]
    body = [r for r in rows[1:] if any(v not in (None, "") for v in r)]
    position = {name: i for i, name in enumerate(header) if name}
    cols = {}
    for f in schema.fields:
        i = position.get(f.name)
        values = [r[i] if i is not None and i < len(r) else None for r in body]
        cols[f.name] = _convert(values, f)
    return pd.DataFrame(cols)


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            yield sheet_frame(bytes(content))


def read_billing_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Raw billing export rows of every .xlsx workbook under ``path``, with the declared export schema."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path))
    return files.select("content").mapInPandas(_decode, schema=RAW_BILLING_SCHEMA)
