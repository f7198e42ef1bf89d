"""Group near-duplicate texts by the weighted Jaccard similarity of their word shingles.

Shingles of five words are weighted by how often they occur in the text and how
rare they are in the corpus. Improved consistent weighted sampling draws one
shingle per bin, so that two texts draw the same one with a chance close to
their similarity; bands of bins give candidates, which are verified by exact
weighted similarity. Texts connected by verified pairs form a group.

Copies are collapsed first. In a bucket, texts are compared with three leaders
instead of with each other; after that only texts that are still apart are
compared with the others of the bucket, so no link between groups is lost and a
large group of near copies costs a few comparisons per member. That second
comparison passes on only pairs whose outlines, a short bound on the weight they
share, allow the wanted similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import read_table
from riskloom.llm.words import STEP, mixed, rows_from, runs_of, slices, words_of
from riskloom.session import ensure_package_on_executors, fresh_scratch_path, reliable_checkpoint

SHINGLE = 5
SIMILAR = 0.8
BANDS, BAND_BINS = 24, 6
BINS = BANDS * BAND_BINS
#: Shingles in less than one of so many texts all count as equally rare.
RARE = 32
RARITY = 1 + float(np.log(RARE))  # the weight of such a shingle
#: Texts per shingle are counted in so many slots, by hash; ``PART`` slots travel together.
SLOTS, PART = 1 << 22, 1 << 12
CELLS, LEVELS = 512, 2
#: For each bin, all bins in a random order of its own.
DONORS = np.argsort(mixed(np.arange(1, BINS * BINS + 1, dtype=np.uint64) * STEP).reshape(BINS, BINS), axis=1)


def shingles_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text: text number, hash and count. A shorter text is one shingle."""
    words = words_of(column)
    sizes = np.diff(words.first)
    runs = runs_of(words.hashes, SHINGLE)
    inside = np.flatnonzero(words.text_of()[:len(runs)] == words.text_of()[SHINGLE - 1:]) if len(runs) else np.zeros(0, np.int64)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    text, hashes = words.text_of()[inside], runs[inside]
    if len(short):
        padded = rows_from(words, words.first[short], sizes[short], SHINGLE)
        text = np.concatenate([text, short])
        hashes = np.concatenate([hashes, [runs_of(row, SHINGLE)[0] for row in padded]])
    _, first, count = np.unique(mixed(hashes ^ (text.astype(np.uint64) * STEP)), return_index=True, return_counts=True)
    return text[first], hashes[first], count


def outlines(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Where the weight of each of ``n`` texts lies, in a few numbers that bound its similarity to others.

    Rare shingles, which all weigh the same, fall into ``CELLS`` cells by hash;
    a cell sets one bit for each of them, up to ``LEVELS``. A row holds, in
    thousandths, the total weight, the weight of common shingles and that of the
    rare ones beyond the bits, and then the bits.
    """
    rare = np.where(weights >= counts * RARITY - 1e-9, counts, 0)
    cell = np.bincount(text * CELLS + (hashes % np.uint64(CELLS)).astype(np.int64), rare, n * CELLS).reshape(n, CELLS)
    total, common = np.bincount(text, weights, n), np.bincount(text, np.where(rare > 0, 0, weights), n)
    excess = np.maximum(cell - LEVELS, 0).sum(1) * RARITY
    sums = np.stack([np.floor(total * 1000), np.ceil(common * 1000), np.ceil(excess * 1000)], 1).astype(np.int64)
    return np.concatenate([sums, np.packbits(np.concatenate([cell > i for i in range(LEVELS)], 1), 1).view(np.int64)], 1)


def may_be_similar(left: Column, right: Column, similar: float) -> Column:
    """Whether the outlines of two texts allow a similarity of ``similar``; never false if they have it.

    The weight that two texts share is at most the smaller of their weights in
    each cell and among common shingles.
    """
    bits = reduce(Column.__add__, [F.bit_count(left[i].bitwiseAND(right[i])) for i in range(3, 3 + CELLS * LEVELS // 64)])
    shared = bits * (RARITY * 1000 + 0.01) + F.least(left[1], right[1]) + F.least(left[2], right[2])
    return shared * (1 + similar) + 1 >= (left[0] + right[0]) * similar


def draws(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Band keys of ``n`` texts from their weighted shingles (0 for a text without any).

    Each shingle takes part in the bin of its hash. An empty bin repeats the
    first filled one in an order of its own (``DONORS``), so that a changed
    shingle of a short text spoils bins all over the bands by chance, as in a
    long text, and not a whole run of them.
    """
    def uniform(i: int) -> np.ndarray:
        return ((mixed(hashes + np.uint64(i * int(STEP) % 2**64)) >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53

    rate = -np.log(uniform(1) * uniform(2))
    shift = uniform(3)
    level = np.floor(np.log(weights) / rate + shift)
    rank = np.log(-np.log(uniform(4) * uniform(5))) - rate * (level - shift) - rate
    slot = text * BINS + (hashes % np.uint64(BINS)).astype(np.int64)
    best = np.full(n * BINS, np.inf)
    np.minimum.at(best, slot, rank)
    won = rank == best[slot]
    drawn = np.zeros(n * BINS, np.uint64)
    drawn[slot[won]] = mixed(hashes[won] ^ (level[won].astype(np.int64).view(np.uint64) * STEP))
    filled = np.isfinite(best).reshape(n, BINS)
    donor = np.tile(np.arange(BINS), (n, 1))
    row, place = np.nonzero(~filled & filled.any(1, keepdims=True))
    for order in DONORS.T:
        if not len(row):
            break
        donor[row, place] = order[place]
        empty = ~filled[row, order[place]]
        row, place = row[empty], place[empty]
    drawn = np.take_along_axis(drawn.reshape(n, BINS), donor, 1).reshape(n, BAND_BINS, BANDS)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (n, 1))
    for i in range(BAND_BINS):
        keys = mixed(keys * STEP + drawn[:, i])
    keys[~filled.any(1)] = 0
    return keys


def slot_of(hashes: np.ndarray) -> np.ndarray:
    """The slot in which a shingle's texts are counted."""
    return (mixed(hashes + STEP) % np.uint64(SLOTS)).astype(np.int64)


class Weights:
    """Shingle weights from the corpus: count times one plus the log of texts per text that has it."""

    def __init__(self, slots: np.ndarray, texts: np.ndarray, total: int):
        order = np.argsort(slots)
        self.slots, self.rarity = slots[order], 1 + np.log(total / np.minimum(texts[order], total))

    def of(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        rarity = np.full(len(hashes), RARITY)
        if len(self.slots):
            slots = slot_of(hashes)
            place = np.minimum(np.searchsorted(self.slots, slots), len(self.slots) - 1)
            common = self.slots[place] == slots
            rarity[common] = self.rarity[place[common]]
        return counts * rarity


def shingle_weights(docs: DataFrame) -> Weights:
    """Weights from the number of texts per shingle, counted over all texts.

    Each task adds up its texts in ``SLOTS`` counters, and the counters of all
    tasks are summed in parts. Only slots that one of ``RARE`` texts fills are
    kept: at most ``RARE`` times as many as an average text has shingles,
    whatever the size of the corpus. A rare shingle that shares its slot with a
    common one weighs as much as that one, in every text alike.
    """
    texts = docs.select("text").where("text IS NOT NULL")
    total = texts.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                slots, n = np.unique(slot_of(shingles_of(part.column("text"))[1]), return_counts=True)
                held[slots] += n.astype(np.uint32)
        rows = held.reshape(-1, PART)
        filled = np.flatnonzero(rows.any(1))
        # The narrowest integers that hold a part's counters: one byte each, mostly.
        narrow = [rows[i].astype(np.min_scalar_type(int(rows[i].max()))).tobytes() for i in filled]
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(narrow, pa.binary())], ["part", "counters"])

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counters in zip(batch.column("part").to_pylist(), batch.column("counters")):
                held = counters.as_buffer()
                sums.setdefault(part, np.zeros(PART, np.int64))
                sums[part] += np.frombuffer(held, f"u{len(held) // PART}")
        for part, n in sums.items():
            often = np.flatnonzero(n * RARE >= total)
            yield pa.RecordBatch.from_arrays([pa.array(part * PART + often), pa.array(n[often])], ["slot", "n"])

    counts = texts.mapInArrow(count, "part long, counters binary").repartition("part").mapInArrow(
        common, "slot long, n long").toArrow()
    return Weights(counts.column("slot").to_numpy(), counts.column("n").to_numpy(), total)


def similarity(left: pa.Array, right: pa.Array, weights: Weights) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts: sum of the smaller over sum of the larger weights."""
    sides = []
    for column in (left, right):
        text, hashes, counts = shingles_of(column)
        sides.append((mixed(hashes ^ (text.astype(np.uint64) * STEP)), text, weights.of(hashes, counts)))
    (a, text_a, weight_a), (b, text_b, weight_b) = sides
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    n = len(left)
    smaller = np.bincount(text_a[at_a], np.minimum(weight_a[at_a], weight_b[at_b]), n)
    both = np.bincount(text_a, weight_a, n) + np.bincount(text_b, weight_b, n)
    return smaller / np.maximum(both - smaller, 1e-12)


def components(links: DataFrame) -> DataFrame:
    """The smallest connected id of every id in ``links`` (a, b), as (id, root).

    Each round takes the smallest root among neighbours and then that root's
    own root, until nothing changes.
    """
    both = reliable_checkpoint(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    roots = reliable_checkpoint(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("root")))
    while True:
        near = both.join(roots, both.b == roots.id).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots.id == near.a).select("id", F.least("root", "near").alias("next"), "root")
        jump = roots.select(F.col("id").alias("next"), F.col("root").alias("far"))
        found = reliable_checkpoint(lower.join(jump, "next", "left").select(
            "id", F.least("next", "far").alias("next"), "root"))
        roots = found.select("id", F.col("next").alias("root"))
        if found.where("next <> root").isEmpty():
            return roots


def verified(pairs: DataFrame, texts: DataFrame, weights: Weights, similar: float) -> DataFrame:
    """The pairs (a, b) of ids whose texts (id, text) are at least ``similar``."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                close = similarity(part.column("text"), part.column("other"), shared.value) >= similar
                yield part.select(["a", "b"]).filter(pa.array(close))

    first = pairs.join(texts.select(F.col("id").alias("a"), "text"), "a")
    return first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b").select(
        "a", "b", "text", "other").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The group of every document: doc_id, copy_of, class_id.

    ``copy_of`` is the smallest doc_id with an equal text, ``class_id`` the
    smallest doc_id of all texts that verified pairs connect. Null counts as an
    empty text; empty texts are copies of each other and similar to nothing
    else. A text of fewer than five words is one shingle. Repeated rows each
    give a row; an empty table gives none; other columns are ignored.
    """
    ensure_package_on_executors(docs.sparkSession)
    weights = shingle_weights(docs)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, hashes, counts = shingles_of(part.column("text"))
                held = shared.value.of(hashes, counts)
                signs = draws(text, hashes, held, part.num_rows), outlines(text, hashes, counts, held, part.num_rows)
                keys, outline = (pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(
                    pa.list_(pa.int64())) for x in signs)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("digest"), keys, outline],
                                                 ["doc_id", "digest", "keys", "outline"])

    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    signed = reliable_checkpoint(docs.select(F.col("doc_id").cast("long"), "text", digest.alias("digest")).mapInArrow(
        sign, "doc_id long, digest binary, keys array<long>, outline array<long>"))
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("copy_of"))
    members = reliable_checkpoint(signed.join(copies, "digest").select(
        "doc_id", "copy_of", *[F.when(F.col("doc_id") == F.col("copy_of"), F.col(c)).alias(c) for c in ("keys", "outline")]))
    distinct = members.where("keys IS NOT NULL AND keys[0] <> 0").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id")
    in_band = distinct.select("id", F.explode("keys").alias("key"))
    leaders = in_band.groupBy("key").agg(
        F.count("*").alias("n"), F.min("id").alias("lead"),
        F.min_by("id", F.xxhash64("id")).alias("lead2"), F.max_by("id", F.xxhash64("id")).alias("lead3")).where("n > 1")
    buckets = reliable_checkpoint(in_band.join(leaders.drop("n"), "key"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        buckets.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    texts = stored(texts)
    pairs = reliable_checkpoint(buckets.select("id", F.explode(F.array("lead", "lead2", "lead3")).alias("lead")).where(
        "id <> lead").select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b")).distinct())
    links = reliable_checkpoint(verified(pairs, texts, weights, similar))
    roots = components(links)

    placed = buckets.select("key", "id", "lead").join(roots, "id", "left").select("key", "id", "lead", F.coalesce("root", "id").alias("root"))
    of_lead = roots.select(F.col("id").alias("lead"), F.col("root").alias("lead_root"))
    placed = reliable_checkpoint(placed.join(of_lead, "lead", "left").select(
        "key", "id", "root", (F.col("root") != F.coalesce("lead_root", "lead")).alias("apart")))
    unsettled = reliable_checkpoint(placed.join(placed.where("apart").select("key").distinct(), "key", "left_semi").join(
        distinct.select("id", "outline"), "id"))
    apart = unsettled.where("apart").select(
        "key", F.col("id").alias("other"), F.col("root").alias("other_root"), F.col("outline").alias("other_outline"))
    close = may_be_similar(F.col("outline"), F.col("other_outline"), similar)
    rest = unsettled.join(apart, "key").where((F.col("root") != F.col("other_root")) & close).select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    more = reliable_checkpoint(verified(rest, texts, weights, similar))
    if not more.isEmpty():
        roots = components(links.unionByName(more))
    return members.join(roots.select(F.col("id").alias("copy_of"), "root"), "copy_of", "left").select(
        "doc_id", "copy_of", F.coalesce("root", "copy_of").alias("class_id"))


def stored(df: DataFrame) -> DataFrame:
    """Write a table of texts once, as Parquet in the shared scratch folder, and read it from there."""
    path = fresh_scratch_path(df.sparkSession, "texts")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def one_of_each_group(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The documents, with all columns, without near duplicates: the smallest doc_id of each group stays."""
    groups = near_duplicate_groups(docs, similar).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, for removing repeated content."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
