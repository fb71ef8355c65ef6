"""Fill-in-the-middle texts: exact cuts, exact round trips, and what stays plain."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from epilake.llm import fill_middle, jobs

ROWS = [(1, None), (2, ""), (3, "a"), (4, "plain <S> mark"), (5, "ünï 日本 🎈 " * 900), (6, "a" * 5000 + "日" * 5000), (7, "tail <"),
        *((i, f"some text of row {i} <") for i in range(100, 400)), (8, "twice"), (8, "twice"), (None, "no id")]


@settings(max_examples=200, deadline=None)
@given(st.text(), st.sampled_from([0.0, 1.0, 50.0]))
def test_rank_index_finds_every_character(text, error):
    index = fill_middle.RankIndex((text * 3).encode(), error)
    assert [index.offset(i) for i in range(3 * len(text) + 1)] == [len((text * 3)[:i].encode()) for i in range(3 * len(text) + 1)]


def test_segments_are_few_and_errors_bounded():
    index = fill_middle.RankIndex(("ascii only " * 5000 + "日本" * 5000).encode())
    assert len(index.firsts) <= 3 and np.abs(index.residuals.astype(int)).max() <= fill_middle.MOST_ERROR


def _expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    one, two = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:one], text[one:two], text[two:]
    if h[3] % 100 < 20:
        return n, "spm", one, two - one, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", one, two - one, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents(spark, tmp_path):
    table = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "'x' AS form", "'y' AS output", "1 AS id")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    def digest(text): return hashlib.sha256(text.encode()).hexdigest()
    found = [tuple(r) for r in jobs.middles_to_fill(spark, str(tmp_path)).collect()]
    want = [(i, *e[:4], digest(e[4]), digest(t or "")) for i, t in ROWS for e in [_expected(i, t)]]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(table.limit(0)).count() == 0
