"""Find stretches of text that repeat a passage over and over, and keep the passage once.

A run is a stretch of words in which words p apart are equal, with the smallest
such p as its period, at least two periods long, and extended as far as it
goes. Looped model output, repeated menus and padded pages look like this.

Periods are searched by octaves (4 to 7, 8 to 15, ...). A document is cut into
overlapping tiles, longer ones for longer periods, and each tile is solved by
itself: at boundaries one octave's lower period apart, the Z-values (how many
words from the boundary on, and before it, recur p words later) show every run
that crosses the boundary. Fragments of one document and period then meet in a
shuffle and are joined where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.llm.tables import with_computed
from riskloom.session import ensure_package_on_executors

BLANK = "[\\x20\\x09-\\x0D]+"
BLANKS = " \t\n\x0b\f\r"
SHORTEST = 12           # words of the shortest run
TILE_OCTAVE = 9         # tiles of the default length hold all periods below 2^(this + 1)
TILE_WORDS = 1 << (TILE_OCTAVE + 4)


def words(text: str) -> F.Column:
    """The words between ASCII white space of a text column; null for a null or blank text."""
    trimmed = F.btrim(F.col(text), F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANK))


#: Octaves (low to high) and first word of each tile of a document with n words. A tile of octave k has
#: 16·2^k words and shares 4·2^k, two periods at least, with the next one.
TILES = f"""
CASE WHEN n <= {TILE_WORDS} THEN array(struct(0 AS low, 62 AS high, 0 AS start))
ELSE flatten(transform(sequence({TILE_OCTAVE}, length(bin(n)) - 2), k -> transform(
    sequence(0, greatest(0, n - 4 * shiftleft(1, k)), 12 * shiftleft(1, k)),
    start -> struct(IF(k = {TILE_OCTAVE}, 0, k) AS low, k AS high, start AS start)))) END
"""


class Ranks:
    """Numbers for all groups of 1, 2, 4, ... words of a tile; equal groups have equal numbers.

    Groups are doubled as long as any occurs twice, so common stretches of any
    two places are measured exactly in a few steps.
    """

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        self.levels: list[np.ndarray] = []
        distinct, group = np.unique(codes, return_inverse=True)
        while len(distinct) < len(group):
            size = 1 << len(self.levels)
            self.levels.append(group)
            if 2 * size > self.n:
                break
            distinct, group = np.unique(group[:self.n - 2 * size + 1] * np.int64(self.n + 1) + group[size:], return_inverse=True)

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from the places ``a`` and ``b`` > a on."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            group, size = self.levels[level], 1 << level
            fits = b + length + size <= self.n
            last = len(group) - 1
            same = group[np.minimum(a + length, last)] == group[np.minimum(b + length, last)]
            length += size * (fits & same)
        return length

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words that end before the places ``a`` and ``b`` > a."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            group, size = self.levels[level], 1 << level
            fits = a - length - size >= 0
            same = group[np.maximum(a - length - size, 0)] == group[np.maximum(b - length - size, 0)]
            length += size * (fits & same)
        return length


def runs_in_tile(codes: np.ndarray, low: int = 0, high: int = 62) -> np.ndarray:
    """Rows (start, end, period) of all runs in a tile whose period lies in the octaves low to high."""
    ranks, n = Ranks(codes), len(codes)
    found = [np.empty((0, 3), np.int64)]
    for p in (1, 2, 3) if low == 0 and ranks.levels else ():
        same = ranks.levels[0][p:] == ranks.levels[0][:-p]
        edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
        found.append(np.stack([edges[::2], edges[1::2] + p, np.full(len(edges) // 2, p)], axis=1))
    for octave in range(max(low, 2), high + 1):
        shortest, half = 1 << octave, 1 << (octave - 1)
        if 2 * shortest > n or octave > len(ranks.levels):
            break
        # A run of period p around a boundary repeats p words there, half of them on one side.
        boundary = np.repeat(np.arange(0, n, shortest), shortest)
        later = boundary + np.tile(np.arange(shortest, 2 * shortest), len(boundary) // shortest)
        group = ranks.levels[octave - 1]
        last = len(group) - 1
        right = (later <= last) & (group[np.minimum(boundary, last)] == group[np.minimum(later, last)])
        left = (boundary >= half) & (later <= n) & (
            group[np.maximum(boundary - half, 0)] == group[np.minimum(later - half, last)])
        near = right | left
        boundary, later = boundary[near], later[near]
        start, end = boundary - ranks.before(boundary, later), later + ranks.after(boundary, later)
        found.append(np.stack([start, end, later - boundary], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(2 * runs[:, 2], SHORTEST)]
    # Multiples of a period span the same words; the smallest comes first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]]
    return runs if low == 0 else runs[[not _has_part_period(ranks, *run) for run in runs.tolist()]]


def _has_part_period(ranks: Ranks, start: int, end: int, period: int) -> bool:
    """Whether a run also has a period that divides the given one, by its prime factors."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            part = period // factor
            if start + part + ranks.after(np.array([start]), np.array([start + part]))[0] >= end:
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, periods, starts, ends = [], [], [], []
        tiles = zip(batch.column("_key").to_pylist(), batch.column("codes"), *[
            batch.column(c).to_pylist() for c in ("low", "high", "start")])
        for key, codes, low, high, offset in tiles:
            runs = runs_in_tile(codes.values.to_numpy(zero_copy_only=False), low, high)
            keys += [key] * len(runs)
            starts.append(runs[:, 0] + offset)
            ends.append(runs[:, 1] + offset)
            periods.append(runs[:, 2])
        joined = [np.concatenate([np.empty(0, np.int64), *c]) for c in (periods, starts, ends)]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *map(pa.array, joined)],
                                         ["_key", "period", "start", "end"])


@F.pandas_udf(StringType())
def _collapsed(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """The words outside the given stretches, joined by one space; null for a null text."""
    def collapse(text: str | None, starts: np.ndarray, ends: np.ndarray) -> str | None:
        if text is None:
            return None
        parts = text.encode().split()
        change = np.zeros(len(parts) + 1, np.int64)
        np.add.at(change, np.asarray(starts), 1)
        np.add.at(change, np.asarray(ends), -1)
        return b" ".join([w for w, over in zip(parts, np.cumsum(change).tolist()) if not over]).decode()

    return pd.Series([collapse(*row) for row in zip(text, starts, ends)], dtype=object)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All runs of every document, and its text with each run cut down to one period.

    Returns doc_id, runs (start, length and period in words, by start and
    period) and collapsed (the kept words joined by one space). Null, blank and
    run-free texts have no runs. Repeated rows are each returned; rows that
    share an id but not the text are told apart. An empty table gives no rows;
    other columns are ignored. Words are compared by 64-bit hashes.
    """
    ensure_package_on_executors(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")), F.length("text")).alias("_key"))
    coded = with_computed(rows, "codes", F.transform(words("text"), lambda w: F.xxhash64(w))) \
        .where(F.size("codes") >= SHORTEST).withColumn("n", F.size("codes"))
    tiles = coded.select("_key", "codes", "n", F.explode(F.expr(TILES)).alias("tile")).select(
        "_key", "tile.*", F.slice("codes", F.col("tile.start") + 1, F.when(F.col("n") <= TILE_WORDS, F.col("n")).otherwise(
            F.lit(16) * F.expr("shiftleft(1, tile.high)"))).alias("codes"))
    fragments = tiles.mapInArrow(_solve, "_key string, period long, start long, end long")
    earlier = Window.partitionBy("_key", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("_key", "period").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(earlier) - F.col("period"), F.lit(True))
    stitched = (fragments.withColumn("_apart", apart.cast("int")).withColumn("_run", F.sum("_apart").over(until))
                .groupBy("_key", "period", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    runs = stitched.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct(
        "start", (F.col("end") - F.col("start")).alias("length"), "period"))).alias("runs"))
    dropped = [F.transform("runs", lambda r: r["start"] + r["period"]), F.transform("runs", lambda r: r["start"] + r["length"])]
    repeated = F.col("runs").isNotNull()
    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    return rows.join(runs, "_key", "left").select(
        "doc_id", F.coalesce("runs", none).alias("runs"),
        F.coalesce(_collapsed(F.when(repeated, F.col("text")), *dropped), F.array_join(words("text"), " "), F.lit(""))
        .alias("collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, its longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return periodic_runs(docs).withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(F.lit("")).cast("binary"), 256)
        .alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
