"""Excel ``.xlsx`` workbooks as Spark tables.

An ``.xlsx`` file is a zip of XML parts.  Each workbook is one row of Spark's
``binaryFile`` source and is decoded on an executor: the first sheet in
workbook order, its first row as header, shared and inline strings, and the
workbook's date system (1900, or 1904 when the workbook says so).  Other
sheets are ignored.
"""

from __future__ import annotations

import math
import datetime as dt
import io
import posixpath
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelfolio.session import ship_package

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch.upper()) - ord("A") + 1)
    return idx - 1


def serial_to_date(serial: float, date1904: bool = False) -> dt.date:
    """An Excel day number as a date (1900 system counts the phantom 1900-02-29)."""
    if date1904:
        return dt.date(1904, 1, 1) + dt.timedelta(days=int(serial))
    day = int(serial)
    if day < 60:
        return dt.date(1899, 12, 31) + dt.timedelta(days=day)
    return dt.date(1899, 12, 30) + dt.timedelta(days=day)


def _first_sheet_path(zf: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(_REL_ID)
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            return path, date1904
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    out = []
    for si in root.findall("m:si", _NS):
        out.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    return out


def sheet_rows(content: bytes):
    """Yield the first sheet's rows as lists of typed cells, and the date system.

    A cell is ``("n", float)``, ``("s", str)``, ``("b", bool)``, ``("d", iso str)``,
    ``("e", error text)`` or None for an empty cell.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        path, date1904 = _first_sheet_path(zf)
        strings = _shared_strings(zf)
        root = ET.fromstring(zf.read(path))
        rows = []
        for row in root.iter(f"{{{_NS['m']}}}row"):
            cells = {}
            for c in row.findall("m:c", _NS):
                kind = c.get("t", "n")
                v = c.find("m:v", _NS)
                text = v.text if v is not None else None
                if kind == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    text = "".join(t.text or "" for t in is_.iter(f"{{{_NS['m']}}}t")) if is_ is not None else None
                    kind = "s"
                elif kind == "s" and text is not None:
                    text = strings[int(text)]
                elif kind == "str":
                    kind = "s"
                if text is None:
                    value = None
                elif kind == "n":
                    value = ("n", float(text))
                elif kind == "b":
                    value = ("b", text == "1")
                else:
                    value = (kind, text)
                cells[_column_index(c.get("r"))] = value
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i) for i in range(width)])
        return rows, date1904


def _as_date(cell, date1904: bool):
    if cell is None:
        return None
    kind, value = cell
    if kind == "n":
        return serial_to_date(value, date1904)
    if kind in ("s", "d"):
        try:
            return dt.date.fromisoformat(value.strip()[:10])
        except ValueError:
            return None
    return None


def _as_double(cell):
    if cell is None:
        return None
    kind, value = cell
    if kind == "n":
        return value
    if kind == "s":
        try:
            number = float(value.strip())
        except ValueError:
            return None
        return number if math.isfinite(number) else None  # "nan" and "inf" are words, not numbers
    return None


def _decode_fn(schema: T.StructType):
    names = [f.name for f in schema.fields]

    def fn(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                rows, date1904 = sheet_rows(content)
                if not rows:
                    continue
                header = [c[1].strip() if c is not None and c[0] == "s" else None for c in rows[0]]
                missing = [n for n in names if n not in header]
                if missing:
                    raise ValueError(f"{path}: header lacks {missing}")
                pos = {n: header.index(n) for n in names}
                cols = {n: [] for n in names}
                for r in rows[1:]:
                    if all(c is None for c in r):
                        continue
                    for f in schema.fields:
                        i = pos[f.name]
                        cell = r[i] if i < len(r) else None
                        if isinstance(f.dataType, T.DateType):
                            cols[f.name].append(_as_date(cell, date1904))
                        else:
                            cols[f.name].append(_as_double(cell))
                arrays = [
                    pa.array(cols[f.name], type=pa.date32() if isinstance(f.dataType, T.DateType) else pa.float64())
                    for f in schema.fields
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return fn


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, glob_filter: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder``, typed by ``schema``.

    Date columns take date cells or day serials; numeric columns take numbers
    (or numeric text); error cells, empty cells and other text become null.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob_filter).load(folder)
    return files.select("path", "content").mapInArrow(_decode_fn(schema), schema)
