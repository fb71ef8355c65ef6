"""License notices in text blocks by an exact set-similarity join.

A template and a text block are sets of words.  A block matches when it holds at least
``containment`` of the template's words.  Words are ordered by how many documents of the
corpus hold them, rarest first, and three filters leave few pairs to verify without
losing a match:

* prefix: a match shares one of the template's ``n - needed + 1`` rarest words;
* length: a block has at least ``needed`` words that occur in templates;
* position: the words behind the first shared one must suffice on both sides.

Blocks are overlapping stretches of the whole text, wherever its lines break, so that a
notice lies whole in one.  Inside a block that matches, the notice is the stretch of at
most two template lengths that holds most of the template's words.  Templates are few and
travel with the task; the corpus is read in place, once for the frequencies and once for
the join.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import as_bytes, text_or_empty, words_of

#: Opening words of common license notices, by label.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit-name", "released under the MIT License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("cc-by-long", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("all-rights-reserved", "All rights reserved."),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)

#: Phrases that name a license wherever they stand, by label.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

MATCH = "array<struct<label: string, word: long, words: long, containment: double>>"
SCHEMA = f"doc_id long, n_words long, phrases array<struct<label: string, word: long>>, blocks {MATCH}"


@dataclass
class TemplateIndex:
    """Templates as word lists, rarest first, with an inverted index of their prefixes."""

    templates: tuple[tuple[str, str], ...]
    frequency: dict[bytes, int]
    containment: float
    order: dict[bytes, int] = field(init=False)
    sets: list[tuple[str, list[bytes], int, int]] = field(init=False)
    prefixes: dict[bytes, list[tuple[int, int]]] = field(init=False)

    def __post_init__(self):
        vocabulary = {w for _, text in self.templates for w in words_of(text.encode())}
        ordered = sorted(vocabulary, key=lambda w: (self.frequency.get(w, 0), w))
        self.order = {w: i for i, w in enumerate(ordered)}
        self.sets, self.prefixes = [], defaultdict(list)
        self.longest = 0
        for number, (label, text) in enumerate(self.templates):
            words = words_of(text.encode())
            self.longest = max(self.longest, len(words))
            own = sorted(set(words), key=self.order.__getitem__)
            needed = max(1, ceil(self.containment * len(own) - 1e-9))
            self.sets.append((label, own, needed, 2 * len(words)))
            for position, word in enumerate(own[:len(own) - needed + 1]):
                self.prefixes[word].append((number, position))

    def matches(self, block: list[bytes]) -> list[int]:
        """Numbers of the templates that the block holds."""
        present = set(block)
        shared = sorted(present & self.order.keys(), key=self.order.__getitem__)
        found = {}
        for at, word in enumerate(shared):
            for number, position in self.prefixes.get(word, ()):
                _, own, needed, _ = self.sets[number]
                if number in found or len(shared) < needed:
                    continue
                if 1 + min(len(own) - position - 1, len(shared) - at - 1) < needed:
                    continue
                found[number] = len(present.intersection(own)) >= needed
        return [number for number, held in found.items() if held]

    def stretches(self, block: list[bytes], number: int) -> Iterator[tuple[int, int, frozenset[bytes]]]:
        """Start, length and template words of each stretch of the block that holds the template."""
        _, own, needed, span = self.sets[number]
        places = [(at, word) for at, word in enumerate(block) if word in own]
        for i, (start, _) in enumerate(places):
            words, end = set(), start
            for at, word in places[i:]:
                if at >= start + span:
                    break
                if word not in words:
                    words.add(word)
                    end = at
            if len(words) >= needed:
                yield start, end + 1 - start, frozenset(words)

    def notices(self, text: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Label, words before, length and containment of the notices in a text, in text order.

        Of two in one place, one whose shared words are all among the other's says nothing
        of its own and is left out: a notice for version 3 is none for version 2.  Where
        both share the same words, the template that is held more fully counts.
        """
        half, found = 2 * self.longest, set()
        for before in range(0, max(len(text) - half, 1), half):
            block = text[before:before + 2 * half]
            for number in self.matches(block):
                label, own, *_ = self.sets[number]
                found.update((label, before + at, size, len(words) / len(own), words)
                             for at, size, words in self.stretches(block, number))
        kept = defaultdict(list)
        for notice in sorted(found, key=lambda n: (-len(n[4]), -n[3], n[2], n[1], n[0])):
            label, at, size, share, words = notice
            near = (n for cell in range(at // half - 1, at // half + 2) for n in kept.get(cell, ()))
            if not any(at < start + length and start < at + size
                       and (words < other or words == other and share < most or label == name)
                       for name, start, length, most, other in near):
                kept[at // half].append(notice)
        return sorted((notice[:4] for own in kept.values() for notice in own), key=lambda n: (n[1], n[0]))


def phrase_places(words: list[bytes], phrases: list[tuple[str, list[bytes]]]) -> list[dict]:
    """Every place where a phrase's words stand one after the other."""
    places = []
    for label, phrase in phrases:
        at = -1
        try:
            while True:
                at = words.index(phrase[0], at + 1)
                if words[at:at + len(phrase)] == phrase:
                    places.append({"label": label, "word": at})
        except ValueError:
            continue
    return places


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """Number of documents that hold each word of a small vocabulary, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                held.update(vocabulary.intersection(words_of(text)))
        yield pa.record_batch([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                              names=["word", "documents"])

    counted = docs.select(text_or_empty(text_col)).mapInArrow(count, "word binary, documents long")
    return {bytes(r["word"]): r["documents"] for r in
            counted.groupBy("word").agg(F.sum("documents").alias("documents")).collect()}


def find_license_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        templates: tuple[tuple[str, str], ...] = TEMPLATES,
                        phrases: tuple[tuple[str, str], ...] = PHRASES, containment: float = 0.8) -> DataFrame:
    """One row per document: id, n_words, phrases (label, word), blocks (label, word, words, containment).

    ``word`` is the number of words before the place.  Whole texts are read; NULL and
    empty texts have no words and no places; repeated rows are answered one by one.
    Other columns are ignored.
    """
    vocabulary = {w for _, text in templates for w in words_of(text.encode())}
    index = TemplateIndex(tuple(templates), word_frequencies(docs, vocabulary, text_col), containment)
    named = [(label, words_of(p.encode())) for label, p in phrases]
    triggers = set(index.prefixes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, found = [], [], []
            for text in as_bytes(batch.column(1)):
                words = words_of(text)
                sizes.append(len(words))
                places.append(phrase_places(words, named))
                notices = index.notices(words) if not triggers.isdisjoint(words) else ()
                found.append([{"label": label, "word": at, "words": size, "containment": share}
                              for label, at, size, share in notices])
            place = pa.struct([("label", pa.string()), ("word", pa.int64())])
            match = pa.struct([*place, ("words", pa.int64()), ("containment", pa.float64())])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(place)),
                                   pa.array(found, pa.list_(match))], names=["doc_id", "n_words", "phrases", "blocks"])

    rows = docs.select(F.col(id_col).cast("long"), text_or_empty(text_col))
    return rows.mapInArrow(scan, SCHEMA).withColumnRenamed("doc_id", id_col)
