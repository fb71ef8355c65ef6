"""Source readers on small files written by the tests, including malformed ones."""

from __future__ import annotations

import json
import re
import zipfile

import pytest
from pyspark.sql import functions as F
from epilake.sources import tables as T

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(path, sheets, strings):
    """A minimal workbook: ``sheets`` are lists of row XML strings; ``strings`` shared."""
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", "<Types/>")
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
                    + "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>'
                              for i in range(1, len(sheets) + 1))
                    + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="rId{i}" Type="ws" Target="worksheets/sheet{i}.xml"/>'
                              for i in range(1, len(sheets) + 1))
                    + "</Relationships>")
        for i, rows in enumerate(sheets, start=1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml",
                        f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>')
        zf.writestr("xl/sharedStrings.xml",
                    f'<sst xmlns="{_MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in strings)
                    + "</sst>")


def test_read_country_json(spark, tmp_path):
    # Invented country objects, shaped like the landed feed.
    docs = [{"cca3": "AAA", "name": {"common": "Aland", "official": "The Aland"}, "region": "Europe",
             "capital": ["X", "Y"], "latlng": [1.0, 2.0], "languages": {"a": "Ay"},
             "currencies": {"AAD": {"name": "Dollar"}}, "population": 5},
            {"name": {"common": "Nocode"}}]
    p = tmp_path / "feed.json"
    p.write_text(json.dumps(docs))
    df = T.read_country_json(spark, str(p))
    assert df.count() == 2
    from epilake.operators import silver

    flat = silver.flatten_countries(df).collect()
    assert [(r.iso_code, r.capital, r.lon, r.currencies) for r in flat] == [("AAA", "X", 2.0, "AAD")]
    assert df.where(F.col("cca3").isNull()).count() == 1
