"""Turn documents into fill-in-the-middle training examples, cut between words.

A text is cut into units: runs of ASCII letters, and every other character by
itself. Two cuts between units give a prefix, a middle and a suffix, which are
put in an order that teaches a model to write the middle last.

The places where a text may be cut form a compressed set of offsets, in blocks
of 65,536 characters. Each block is kept as the smallest of a sorted array, a
bitmap or a list of runs, with the number of places before it. The n-th place
is found by a search over these numbers and a selection within one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import read_table
from riskloom.llm.words import slices
from riskloom.session import ensure_package_on_executors

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 1 << 16


class ArrayBlock:
    """Few places: their sorted offsets."""

    def __init__(self, inside: np.ndarray):
        self.places = np.flatnonzero(inside).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.places[rank])


class BitmapBlock:
    """Many scattered places: one bit per offset, and the number of bits before each 64-bit word."""

    def __init__(self, inside: np.ndarray):
        bits = np.zeros(BLOCK, bool)
        bits[:len(inside)] = inside
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - self.before[word]])


class RunBlock:
    """Long stretches of places: their starts, and the number of places before each."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts = starts
        self.before = np.concatenate([[0], np.cumsum(ends - starts)])

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run] + rank - self.before[run])


class PlaceSet:
    """A set of offsets, given as one truth value per offset, that finds its n-th member."""

    def __init__(self, inside: np.ndarray):
        self.blocks, sizes = [], [0]
        for start in range(0, len(inside), BLOCK):
            part = inside[start:start + BLOCK]
            size = int(np.count_nonzero(part))
            edges = np.flatnonzero(np.diff(part, prepend=False, append=False))
            if 4 * (len(edges) // 2) < min(2 * size, BLOCK // 8):
                self.blocks.append(RunBlock(edges[::2], edges[1::2]))
            else:
                self.blocks.append(ArrayBlock(part) if 2 * size <= BLOCK // 8 else BitmapBlock(part))
            sizes.append(size)
        self.before = np.cumsum(sizes)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        """The member with ``rank`` smaller ones."""
        block = int(np.searchsorted(self.before, rank, "right")) - 1
        return BLOCK * block + self.blocks[block].select(rank - int(self.before[block]))


def places_to_cut(text: str) -> PlaceSet:
    """Offsets before, between and after the units of a text, in characters."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = ((points | 32) - np.uint32(97)) < 26
    inside = np.ones(len(points) + 1, bool)
    inside[1:-1] = ~(letter[1:] & letter[:-1])
    return PlaceSet(inside)


def fill_in_middle(docs: DataFrame, seed: int = 1, percent_changed: int = 90, percent_suffix_first: int = 20) -> DataFrame:
    """One training example per document.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars and
    output. The form is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix,
    middle) or 'plain' (the text as it is, with null lengths). Cuts and forms are
    drawn by a hash of the seed and doc_id, so repeated rows give equal
    examples. Empty and null texts, and texts that hold one of the marks,
    stay plain. An empty table gives no rows; other columns are ignored. No
    shuffle.
    """
    ensure_package_on_executors(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"_h{i + 1}") for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = zip(*[part.column(c).to_pylist() for c in ("text", "_h1", "_h2", "_h3", "_h4")])
                made = [example(text or "", *draws, percent_changed, percent_suffix_first) for text, *draws in rows]
                columns = list(zip(*made)) or [[]] * 5
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *draws).mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def example(text: str, h1: int, h2: int, h3: int, h4: int, percent_changed: int,
            percent_suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, prefix length, middle length, output) of one text."""
    places = places_to_cut(text)
    units = len(places) - 1
    if not text or h3 % 100 >= percent_changed or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, "plain", None, None, text
    start, end = (places.select(rank) for rank in sorted((h1 % (units + 1), h2 % (units + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if h4 % 100 < percent_suffix_first:
        return units, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restored(output: F.Column, form: F.Column) -> F.Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def example_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lengths and digests of every document's training example, with a check that its text can be restored."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
