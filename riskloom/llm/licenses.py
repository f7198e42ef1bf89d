"""Find licence notices and identifier tags in documents and judge what they allow.

Two Aho-Corasick automata pass over each text once: one finds phrases of
well-known licence notices among the text's words, one finds identifier tags
such as ``SPDX-License-Identifier:``. The expression behind a tag
(``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0``) is
evaluated with a shunting-yard parser: ``or`` leaves the choice of the freer
side, ``and`` binds to both sides, ``with`` adds an exception that loosens a
licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import read_table
from riskloom.llm.words import slices
from riskloom.session import ensure_package_on_executors

#: Notices that every scan reports by their places.
MAIN_NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices, in small letters and digits, and what they name.
NOTICES = MAIN_NOTICES | {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "eclipse public license": "epl",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution 4 0 international": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "cc0 1 0 universal": "cc0",
    "all rights reserved": "all-rights-reserved",
}
#: How far a licence limits use in training data: 0 not at all, 1 forbids commercial use or any use.
LIMITS = {"mit": 0.1, "apache-2": 0.1, "bsd": 0.1, "isc": 0.1, "unlicense": 0.0, "cc0": 0.0, "cc-by": 0.1,
          "mpl-2": 0.3, "lgpl": 0.3, "epl": 0.3, "gpl-2": 0.6, "gpl-3": 0.6, "agpl-3": 0.7, "cc-by-sa": 0.6,
          "cc-by-nc": 1.0, "cc-by-nd": 1.0, "all-rights-reserved": 1.0}
UNKNOWN_LIMIT = 0.5
TAGS = ("spdx-license-identifier:", "license-expression:")
#: Beginnings of identifiers, longest first where one begins another.
FAMILIES = (("apache-2", "apache-2"), ("agpl", "agpl-3"), ("lgpl", "lgpl"), ("gpl-2", "gpl-2"), ("gpl-3", "gpl-3"),
            ("mpl-2", "mpl-2"), ("epl", "epl"), ("bsd", "bsd"), ("isc", "isc"), ("mit", "mit"), ("cc0", "cc0"),
            ("cc-by-nc", "cc-by-nc"), ("cc-by-nd", "cc-by-nd"), ("cc-by-sa", "cc-by-sa"), ("cc-by", "cc-by"),
            ("unlicense", "unlicense"))
WORDS = bytes(b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
TOKEN = re.compile(r"[ \t]*(\(|\)|[a-z0-9][a-z0-9.+:-]*)")
BINDING = {"or": 1, "and": 2, "with": 3}


def label_of(identifier: str) -> str:
    """The licence that an identifier names, without its minor version; unknown ones stay as they are."""
    return next((label for start, label in FAMILIES if identifier.startswith(start)), identifier.rstrip("."))


def evaluate(text: str, at: int = 0) -> tuple[set[str], float] | None:
    """(licences named, limit of use) of the expression that stands at a place of a lower-case text.

    The expression ends where no further part can follow, so prose behind it
    does no harm; operators and brackets left open are closed. None where no
    identifier stands first.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        limit = {"or": min, "and": max, "with": lambda a, b: a / 2}[operator](left[1], right[1])
        values.append((left[0] if operator == "with" else left[0] | right[0], limit))

    operand_next = True
    while token := TOKEN.match(text, at):
        part = token.group(1)
        if operand_next and part == "(":
            operators.append(part)
        elif operand_next and part != ")" and part not in BINDING:
            label = label_of(part)
            values.append(({label}, LIMITS.get(label, UNKNOWN_LIMIT)))
            operand_next = False
        elif not operand_next and part in BINDING:
            while operators and BINDING.get(operators[-1], 0) >= BINDING[part]:
                apply()
            operators.append(part)
            operand_next = True
        elif not operand_next and part == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
        at = token.end()
    while operand_next and operators:
        # An operator or bracket without anything behind it counts for nothing.
        operand_next = operators.pop() == "("
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return values[0] if values else None


class Scanner:
    """Finds notices and tags; one per task."""

    def __init__(self) -> None:
        import ahocorasick

        self.notices, self.tags = ahocorasick.Automaton(), ahocorasick.Automaton()
        for phrase in NOTICES:
            self.notices.add_word(f" {phrase} ", phrase)
        for tag in TAGS:
            self.tags.add_word(tag, tag)
        self.notices.make_automaton()
        self.tags.make_automaton()

    def scan(self, text: str) -> tuple[int, list[dict], list[str], float]:
        """(words, places of notices, labels, limit of use) of one text."""
        data = text.encode()
        words = data.translate(WORDS).split()
        line = f" {b' '.join(words).decode('latin-1')} "
        hits = [(end - len(phrase) - 1, phrase) for end, phrase in self.notices.iter(line)]
        blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32) if hits else None
        places = [{"phrase": phrase, "label": NOTICES[phrase], "word": int(np.searchsorted(blanks, start))}
                  for start, phrase in hits]
        labels = {p["label"] for p in places}
        limit = max((LIMITS[name] for name in labels), default=0.0)
        small = data.lower().decode("latin-1")
        for end, _ in self.tags.iter(small):
            found = evaluate(small, end + 1)
            if found:
                labels |= found[0]
                limit = max(limit, found[1])
        return len(words), places, sorted(labels), limit


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices and identifiers of every document.

    Returns doc_id, n_words, notices (phrase, label and number of its first
    word, in text order), labels (sorted) and limit: how far the terms restrict
    use, 0 without any licence, the strictest where several apply. Words are
    runs of digits, non-ASCII characters and letters, A to Z in lower case. Null
    and empty texts have none of these; repeated rows are each scanned; an
    empty table gives no rows; other columns are ignored. No shuffle.
    """
    ensure_package_on_executors(docs.sparkSession)
    place = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])
    kinds = [pa.int64(), pa.list_(place), pa.list_(pa.string()), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            for part in slices(batch, "text"):
                found = list(zip(*[scanner.scan(t or "") for t in part.column("text").to_pylist()])) or [[]] * 4
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found, kinds)],
                                                 ["doc_id", "n_words", "notices", "labels", "limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, notices array<struct<phrase:string,label:string,word:long>>, "
             "labels array<string>, limit double")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document names one of the main licences, all licences it names and how far they limit its use."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    main = F.filter("notices", lambda p: p["phrase"].isin(*MAIN_NOTICES))
    return found.withColumn("main", main).select(
        "doc_id", "n_words", F.size("main").cast("long").alias("n_base"),
        F.array_min("main.word").alias("first_word"), F.array_max("main.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("main.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), F.col("limit").alias("score"))
