"""Stata and Excel readers on small files that the tests write themselves."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from panelfolio.sources.excel import read_workbooks, serial_to_date

SCHEMA = T.StructType([
    T.StructField("gvkey", T.StringType()),
    T.StructField("datadate", T.DateType()),
    T.StructField("sic_2", T.IntegerType()),
    T.StructField("ret", T.DoubleType()),
])


def _frame(n, offset=0):
    return pd.DataFrame({
        "gvkey": [f"{i + offset:06d}" for i in range(n)],
        "datadate": pd.to_datetime([None if i % 7 == 3 else dt.date(2016, 1, 29) + dt.timedelta(days=i) for i in range(n)]),
        "sic_2": [float(i % 90) if i % 5 else np.nan for i in range(n)],
        "ret": [np.nan if i % 4 == 0 else i / 100.0 for i in range(n)],
    })


def _write(df, path):
    df.to_stata(path, write_index=False, convert_dates={"datadate": "td"}, version=118)


def _expected(df):
    rows = []
    for g, d, s, r in df.itertuples(index=False):
        rows.append((g, None if pd.isna(d) else d.date(), None if np.isnan(s) else int(s), None if np.isnan(r) else r))
    return sorted(rows, key=repr)


def _xlsx(sheets, date1904=False, shared=True):
    """A workbook whose sheets are lists of rows; made up for the test."""
    strings = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, tuple):
            return f'<c r="{ref}" t="e"><v>{v[1]}</v></c>'
        if isinstance(v, str):
            if shared:
                strings.append(v)
                return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    parts = {}
    sheet_tags, rels = [], []
    for k, rows in enumerate(sheets, start=1):
        body = "".join(
            f'<row r="{i}">' + "".join(cell(f"{'AB'[j]}{i}", v) for j, v in enumerate(r)) + "</row>"
            for i, r in enumerate(rows, start=1)
        )
        parts[f"xl/worksheets/sheet{k}.xml"] = f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>"
        sheet_tags.append(f'<sheet name="S{k}" sheetId="{k}" r:id="rId{k}"/>')
        rels.append(f'<Relationship Id="rId{k}" Type="worksheet" Target="worksheets/sheet{k}.xml"/>')
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    parts["xl/workbook.xml"] = f"<workbook {ns} {rns}>{pr}<sheets>{''.join(sheet_tags)}</sheets></workbook>"
    parts["xl/_rels/workbook.xml.rels"] = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(rels)
        + "</Relationships>"
    )
    if strings:
        items = "".join(f"<si><t>{s}</t></si>" for s in strings)
        parts["xl/sharedStrings.xml"] = f"<sst {ns}>{items}</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


TB = T.StructType([T.StructField("Date", T.DateType()), T.StructField("DGS3MO", T.DoubleType())])


def test_workbooks_first_sheet_errors_and_serials(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    first = [["Date", "DGS3MO"], [42373, 0.17], [42374, ("e", "#N/A")], [42375, None], [42376, "n/a"],
             [42377, "0.25"], [42373, -0.02]]
    other = [["Date", "DGS3MO"], [40000, 9.9]]
    with open(os.path.join(folder, "y2016.xlsx"), "wb") as fh:
        fh.write(_xlsx([first, other]))
    with open(os.path.join(folder, "y1904.xlsx"), "wb") as fh:
        fh.write(_xlsx([[["DGS3MO", "Date"], [1.5, 0]]], date1904=True, shared=False))
    got = sorted(tuple(r) for r in read_workbooks(spark, folder, TB).collect())
    d = dt.date(2016, 1, 4)
    assert got == sorted([
        (d, 0.17), (d + dt.timedelta(1), None), (d + dt.timedelta(2), None), (d + dt.timedelta(3), None),
        (d + dt.timedelta(4), 0.25), (d, -0.02), (dt.date(1904, 1, 1), 1.5),
    ])


def test_serial_dates():
    assert serial_to_date(42373) == dt.date(2016, 1, 4)
    assert serial_to_date(1) == dt.date(1900, 1, 1)
    assert serial_to_date(61) == dt.date(1900, 3, 1)
