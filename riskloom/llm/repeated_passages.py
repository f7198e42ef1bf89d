"""Remove passages of many words that occur more than once in a corpus.

A passage counts as repeated when a window of ``WINDOW`` consecutive words
starts anywhere else too. Each window is routed by its smallest run of
``ANCHOR`` words, so equal windows always meet in the same reference shard,
together with the words around them. There a suffix automaton of the shard's
distinct stretches is built, and the stretches are streamed through it: the
matching statistics give, at every word, the longest stretch before it that
occurs at least twice. Routing replaces sending every automaton to every
document, which would grow with the square of the corpus.

Stretches whose anchor occurs once need no automaton. A bitmap of fixed size
tells the workers which anchors to leave out; where it is too full it lets more
through, but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import read_table
from riskloom.llm.words import Words, runs_of, slices, words_of
from riskloom.session import ensure_package_on_executors, fresh_scratch_path

WINDOW, ANCHOR = 35, 8
BITMAP_BITS = 1 << 27


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    step, out = 1, values
    while 2 * step <= width:
        out = np.minimum(out[:-step], out[step:])
        step *= 2
    n = len(values) - width + 1
    return np.minimum(out[:n], out[width - step:width - step + n])


def routed_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: anchor, first and last window, whether it recurs inside.

    The lowest six bits of the run hashes are replaced by the position, once
    rising and once falling; the two minima differ when a window holds its
    anchor twice.
    """
    n = len(words.hashes) - window + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(bool)
    runs = runs_of(words.hashes, ANCHOR) & ~np.uint64(63)
    place = np.arange(len(runs), dtype=np.uint64) & np.uint64(63)
    low = smallest(runs | place, window - ANCHOR + 1)
    high = smallest(runs | (np.uint64(63) - place), window - ANCHOR + 1)
    twice = (low & np.uint64(63)) + (high & np.uint64(63)) != 63
    anchor = (low >> np.uint64(6)).view(np.int64)
    text = words.text_of()
    whole = text[:n] == text[window - 1:]
    new = np.ones(n, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | ~whole[:-1] | (text[1:n] != text[:n - 1])
    first = np.flatnonzero(whole & new)
    ends = np.ones(n, bool)
    ends[:-1] = new[1:] | ~whole[1:]
    last = np.flatnonzero(whole & ends)
    inside = np.concatenate([[0], np.cumsum(twice)])
    recurs = (inside[last + 1] > inside[first]) | (last - first >= window - ANCHOR + 1)
    return anchor[first], first, last, recurs


def spaced(words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words' bytes, each with one blank after it, and where each one starts (and the end)."""
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep] + 1
    begin = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(begin[-1]) + np.repeat(starts - begin[:-1], sizes)
    data = words.data[np.minimum(source, len(words.data) - 1)] if len(source) else np.zeros(0, np.uint8)
    data[begin[1:] - 1] = 32
    return data, begin


def repeated_spans(stretches: list[list[bytes]], counts: list[int], window: int) -> list[list[int]]:
    """For each stretch, the word spans (start, end, start, end, ...) whose windows occur at least twice in all.

    Builds one suffix automaton over all stretches, counts how often each state
    occurs (a stretch counts as often as it stands in the corpus), and streams
    every stretch through it.
    """
    after: list[dict[bytes, int]] = [{}]
    link, length, seen = [-1], [0], [0]
    for words, count in zip(stretches, counts, strict=True):
        last = 0
        for word in words:
            known = after[last].get(word)
            if known is not None and length[known] == length[last] + 1:
                last = known
                seen[last] += count
                continue
            state, at = len(after), last
            if known is None:
                after.append({})
                length.append(length[last] + 1)
                link.append(0)
                seen.append(count)
                while at != -1 and word not in after[at]:
                    after[at][word] = state
                    at = link[at]
                if at == -1:
                    last = state
                    continue
            target = after[at][word]
            if length[target] != length[at] + 1:
                copy = len(after)
                after.append(after[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                seen.append(0)
                link[target] = copy
                while at != -1 and after[at].get(word) == target:
                    after[at][word] = copy
                    at = link[at]
                target = copy
            if known is None:
                link[state] = target
                last = state
            else:
                last = target
                seen[last] += count
    for state in sorted(range(1, len(after)), key=length.__getitem__, reverse=True):
        seen[link[state]] += seen[state]
    found = []
    for words in stretches:
        spans, state = [], 0
        for i, word in enumerate(words, 1):
            state = after[state][word]
            while length[link[state]] >= window:
                state = link[state]
            if i >= window and seen[state] > 1:
                if spans and spans[-1] >= i - window:
                    spans[-1] = i
                else:
                    spans += [i - window, i]
        found.append(spans)
    return found


def anchors_seen_twice(docs: DataFrame, window: int) -> np.ndarray:
    """A bitmap of the anchors that occur more than once, as bytes."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                anchor, _, _, recurs = routed_windows(words_of(part.column("text")), window)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(1 + recurs.astype(np.int64))], ["anchor", "n"])

    place = F.pmod("anchor", F.lit(BITMAP_BITS)) + 1
    parts = docs.select("text").mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where(
        "n > 1").groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part, bits in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist(), strict=True):
        bitmap[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without repeated passages: doc_id, text, n_words, n_removed.

    Words are separated by ASCII white space and kept ones joined by one blank.
    All occurrences of a repeated window go, within one document too; what is
    repeated is judged on the texts as given. A null text has no words; repeated
    rows repeat each other's windows; an empty table gives no rows; other
    columns are ignored.
    """
    spark = docs.sparkSession
    ensure_package_on_executors(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(anchors_seen_twice(docs, window))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                anchor, first, last, _ = routed_windows(words, window)
                place = anchor % BITMAP_BITS
                chosen = (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                anchor, first, last = anchor[chosen], first[chosen], last[chosen]
                data, begin = spaced(words, np.ones(len(words.hashes), bool))
                text, held = np.searchsorted(words.first, first, "right") - 1, data.tobytes()
                bounds = zip(begin[first].tolist(), (begin[last + window] - 1).tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), pa.array(first - words.first[text]), pa.array(anchor),
                     pa.array([held[a:b] for a, b in bounds], pa.binary())], ["doc_id", "first", "anchor", "stretch"])

    path = fresh_scratch_path(spark, "stretches")
    docs.select("doc_id", "text").mapInArrow(
        route, f"doc_id {kind}, first long, anchor long, stretch binary").write.option("compression", "zstd").parquet(path)
    stretches = spark.read.parquet(path)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, held, counts = None, [], []

        def result() -> pa.RecordBatch:
            split = [s.split(b" ") for s in held]
            if len(held) == 1 and counts[0] > 1:
                spans = [[0, len(split[0])]]
            else:
                spans = repeated_spans(split, counts, window)
            return pa.RecordBatch.from_arrays(
                [pa.array([anchor] * len(held), pa.int64()), pa.array(held, pa.binary()), pa.array(spans, pa.list_(pa.int64()))],
                ["anchor", "stretch", "spans"])

        for batch in batches:
            done = []
            for key, stretch, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != anchor and held:
                    done.append(result())
                    held, counts = [], []
                anchor = key
                held.append(stretch)
                counts.append(n)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if held:
            yield result()

    distinct = stretches.groupBy("anchor", "stretch").agg(F.count("*").alias("n"))
    spans = distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        match, "anchor long, stretch binary, spans array<long>").where("size(spans) > 0").select(
        F.col("anchor"), F.xxhash64("stretch").alias("digest"), "spans")
    removed = stretches.select("doc_id", "first", "anchor", F.xxhash64("stretch").alias("digest")).join(
        spans, ["anchor", "digest"]).groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.transform("spans", lambda s: s + F.col("first")))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                n, change = len(words.hashes), np.zeros(len(words.hashes) + 1, np.int64)
                lists = part.column("spans").fill_null([])
                edges = np.array(lists.flatten(), np.int64) + np.repeat(words.first[:-1], [len(x) for x in lists])
                np.add.at(change, edges[::2], 1)
                np.add.at(change, edges[1::2], -1)
                keep = np.cumsum(change)[:n] == 0
                data, begin = spaced(words, keep)
                kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
                held, bounds = data.tobytes(), begin[kept].tolist()
                texts = [held[a:max(a, b - 1)] for a, b in zip(bounds, bounds[1:])]
                sizes = np.diff(words.first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes),
                     pa.array(sizes - np.diff(kept))], ["doc_id", "text", "n_words", "n_removed"])

    schema = f"doc_id {kind}, text string, n_words long, n_removed long"
    return docs.select("doc_id", "text").join(removed, "doc_id", "left").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of every document after removing passages that stand elsewhere too."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
