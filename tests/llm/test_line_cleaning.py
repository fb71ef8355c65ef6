"""Line-first cleaning: counts against plain formulas, one case per rule, and the verdict."""

from __future__ import annotations

import random
import re

import pytest

from epilake.llm import jobs, line_cleaning

PICK = random.Random(4)
PROSE = "\n".join(" ".join(f"word{PICK.randrange(900)}" for _ in range(9)) + "." for _ in range(12))
# Lines made up for the test.
MENU = "Home | News | Sports | About us | Contact"
SHOUT = "BUY!! NOW!! CHEAP!! BEST!! OFFER!!"


@pytest.mark.parametrize("line, fault", [
    ("A plain sentence that says something about nothing in particular.", None),
    ("He asked: “is this the end of the long road?”", None),
    ("Short heading", None),
    ("これは長い文です。", None),
    (MENU, "navigation"),
    ("Home › Europe › Weather", "navigation"),
    ("© 2021 Example Press. All rights reserved.", "boilerplate"),
    ("We use cookies to improve your visit.", "boilerplate"),
    (SHOUT, "punctuation"),
    ("one*** two### three$$$ four%%% five", "punctuation"),
    ("a line of many words that just stops without any kind of end", "punctuation"),
])
def test_rules(line, fault):
    assert line_cleaning.LineRules().fault(line.encode()) == fault


ROWS = [(1, None, False), (2, "", False), (3, " \n\t ", False), (4, PROSE, True), (5, f"{MENU}\n{PROSE}\n{SHOUT}", True),
        (6, "\n".join([MENU] * 20), False), (7, "\n".join(f"word{i}*** x{i}&&& y{i}###" for i in range(40)), False),
        (8, "same words again " * 40, False), (9, PROSE, True), (9, PROSE, True), (None, PROSE, True),
        (10, PROSE.replace("weather", "wéäther 日本"), True), (11, f"{PROSE}\n{PROSE}", False)]


def _counts(text: str):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = {at + k for at, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_documents(spark, tmp_path):
    table = spark.createDataFrame([r[:2] for r in ROWS], "doc_id long, text string").selectExpr("*", "1 AS id", "'x' AS kept")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r)[:8] for r in jobs.clean_documents(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(((i, *_counts(t or ""), kept) for i, t, kept in ROWS), key=str)
    texts = {r["doc_id"]: r["text"] for r in line_cleaning.clean_lines(table).collect()}
    assert texts[5] == texts[4] == PROSE and texts[6] == ""
    assert line_cleaning.clean_lines(table.limit(0)).count() == 0
