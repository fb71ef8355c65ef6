"""Helpers shared by the tests: DuckDB views over the raw tables and result comparison."""

from __future__ import annotations

import glob
import math
import os
import zipfile
from xml.sax.saxutils import escape

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with a view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, con, sql: str, ignore: tuple[str, ...] = (), ordered: bool = False):
    """Spark result equals the DuckDB result: columns, row count and rows (as a multiset)."""
    cols = [c for c in df.columns if c not in ignore]
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns if c not in ignore]
    assert cols == want_cols, (cols, want_cols)
    idx = [rel.columns.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert g == w, (g, w)


MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path, rows) -> None:
    """A workbook with one sheet; None leaves a cell out, text cells are written in place."""
    def cell(place: int, number: int, value) -> str:
        ref = f"{chr(65 + place)}{number}"
        if isinstance(value, str):
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f'<c r="{ref}"><v>{value!r}</v></c>'

    lines = [f'<row r="{n}">{"".join(cell(i, n, v) for i, v in enumerate(row) if v is not None)}</row>'
             for n, row in enumerate(rows, 1)]
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                      '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                      'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(lines)}</sheetData></worksheet>')
