"""Quality rules that clean documents line by line before they judge them.

Web text often holds good prose between menus, notices and debris.  Every line is judged
first, by its punctuation, as navigation and as boilerplate, and failing lines are removed.
What counts for the document is how much of it was lost: one that loses too many of its
words was never prose, and is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import LOWER, as_bytes, text_or_empty

SYMBOLS = b"#*$%&|<>"
#: Bytes that begin no character of a word: white space and the later bytes of a character.
NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

#: What may end a sentence, before closing quotes and brackets.
SENTENCE_END = re.compile("(?:[.!?:;]|…|。|！|？|؟|।)(?:[\"'\\])*_]|”|’|»|」|』|）)*\\Z".encode())
#: Words that end in debris: a symbol, or a mark said twice.
DEBRIS = re.compile(rb"[#*$%&|<>](?!\S)|([!?])\1(?!\S)")
#: Signs between the entries of a menu or a path.
BETWEEN = re.compile(r"\||•|·|»|›|→| [/>-] ".encode())
#: Notices that sites put on every page.
BOILERPLATE = re.compile(rb"all rights reserved|\bcookies?\b|\bjavascript\b|privacy policy|terms of (?:use|service)|lorem ipsum"
                         rb"|\bsubscribe\b|sign up|log ?in\b|read more|click here|share (?:this|on)|powered by")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's or a document's words."""

    #: A line fails if more of its words end in debris.
    debris_share: float = 0.3
    #: A line of fewer words needs no sentence end: it may be a heading.
    heading_words: int = 8
    #: A line is navigation if it has so many separators, and at most so many words between them.
    separators: int = 2
    entry_words: float = 4.0
    #: A longer line may speak of cookies and policies.
    notice_words: int = 25
    #: A document that loses more of its words is rejected.
    most_lost: float = 0.4

    def fault(self, line: bytes) -> str | None:
        """The first rule that a line breaks."""
        words = len(line.split())
        between = len(BETWEEN.findall(line))
        if between >= self.separators and words <= self.entry_words * (between + 1):
            return "navigation"
        if words <= self.notice_words and BOILERPLATE.search(line.translate(LOWER)):
            return "boilerplate"
        unended = words >= self.heading_words and not SENTENCE_END.search(line.rstrip())
        return "punctuation" if unended or len(DEBRIS.findall(line)) > self.debris_share * words else None


FAULTS = ("punctuation", "navigation", "boilerplate")


@dataclass
class Cleaned:
    """A text without its failing lines, and the counts that describe it."""

    text: bytes
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lost_words: int
    punctuation: int
    navigation: int
    boilerplate: int


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three that the text holds more than once, the first time included."""
    runs = list(zip(words, words[1:], words[2:]))
    seen = Counter(runs)
    if len(seen) == len(runs):
        return 0
    total = reach = 0
    for at, run in enumerate(runs):
        if seen[run] > 1:
            total += at + 3 - max(reach, at)
            reach = at + 3
    return total


def clean(text: bytes, rules: LineRules) -> Cleaned:
    """Judge every line of a text; lines without a word stay."""
    words, lines = text.split(), text.split(b"\n")
    full = [line for line in lines if line.strip()]
    faults, lost, kept = Counter(), 0, []
    for line in lines:
        fault = rules.fault(line) if line.strip() else None
        if fault:
            faults[fault] += 1
            lost += len(line.split())
        else:
            kept.append(line)
    return Cleaned(b"\n".join(kept), len(words), len(text.translate(None, NOT_COUNTED)),
                   len(text) - len(text.translate(None, SYMBOLS)), len(full) - len(set(full)), repeated_words(words), lost,
                   *(faults[f] for f in FAULTS))


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: LineRules = LineRules(),
                least_words: int = 50, most_repeated_percent: int = 50) -> DataFrame:
    """One row per document: id, the cleaned text, its counts, base_failed and kept.

    Counts describe the text as it came: words, characters in words, symbols, repeated
    lines, words in repeated runs of three; then the words lost with failing lines, and
    the failing lines by rule.  A document fails from the start if it is shorter than
    ``least_words`` or mostly repeats itself.  It is kept if it passes that and loses no
    more of its words than the rules allow.  NULL counts as the empty text, which is too
    short; repeated rows are judged one by one; other columns are ignored.
    """
    counts = [f.name for f in fields(Cleaned)][1:]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [clean(text, rules) for text in as_bytes(batch.column(1))]
            columns = {name: pa.array([getattr(c, name) for c in found], pa.int64()) for name in counts}
            texts = pa.array([c.text for c in found], pa.binary()).cast(pa.string())
            yield pa.record_batch({"id": batch.column(0), "text": texts, **columns})

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(judge, f"id {kind}, text string, " + ", ".join(f"{name} long" for name in counts))
    n, repeated, lost = F.col("n_words"), F.col("n_repeat_words"), F.col("n_lost_words")
    return (found.withColumn("base_failed", (n < least_words) | (100 * repeated > most_repeated_percent * n))
            .withColumn("kept", ~F.col("base_failed") & (lost <= rules.most_lost * n))
            .withColumnRenamed("id", id_col))
