"""Find benchmark items in a corpus, also with edited words.

A random walk over the words of a window (the CGK embedding) turns edit distance
into Hamming distance: both texts read the same random bits, so after an edit
their walks soon fall into step again. Comparing a few sampled steps of the walk
is then a locality-sensitive hash for edit distance; it is repeated ``TABLES``
times, and every window that agrees with an item is verified by exact edit
distance. Windows have the size of the item. Windows that share too few runs of
``GRAM`` words with the items to be within the allowed edits are passed over
before the walk: each edit breaks at most ``GRAM`` of an item's runs. Items are
searched in classes of similar length, so a long one does not widen the windows
and the edit tables of the short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import read_table
from riskloom.llm.words import FOLDED, STEP, Words, mixed, rows_from, runs_of, slices, words_of
from riskloom.session import ensure_package_on_executors

EDITS = 0.2  # of an item's words
WALKS, TABLES_PER_WALK, SAMPLED = 6, 6, 2
GRAM = 3
BLOCK_BYTES = 2 << 20  # of item texts that are broadcast together
WORDS_AT_ONCE = 1 << 20  # in the windows compared together


def walk(windows: np.ndarray, number: int) -> np.ndarray:
    """The embedding of windows (rows of word hashes, filled up with 0): two steps per word.

    A step shows the current word; a random bit, fixed by the step, the word and
    the walk's number, decides whether to go on to the next one.
    """
    n, width = windows.shape
    flat = np.column_stack([windows, np.zeros(n, np.uint64)]).ravel()
    at, last = np.arange(n) * (width + 1), np.arange(n) * (width + 1) + width
    out = np.empty((2 * width, n), np.uint64)
    for step in range(2 * width):
        word = flat[at]
        out[step] = word
        seed = np.uint64((number * 1_000_003 + step + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        bit = ((word ^ seed) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(63)
        np.minimum(at + bit.astype(np.int64), last, out=at)
    return out


def table_keys(windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per table and window: its size and its words at ``SAMPLED`` random steps of a walk."""
    keys = []
    rows = np.arange(len(windows))
    for number in range(WALKS):
        steps = walk(windows, number)
        for table, places in enumerate(np.random.default_rng(number).random((TABLES_PER_WALK, SAMPLED))):
            key = sizes.astype(np.uint64) + np.uint64(table << 32)
            for place in places:
                key = mixed(key * STEP + steps[(place * 1.5 * sizes).astype(np.int64), rows])
            keys.append(key)
    return np.array(keys)


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Levenshtein distance in words of each row of ``a`` to the same row of ``b``, both of one width.

    Exact up to ``most``, else some larger number: only places at most ``most``
    words apart are compared.
    """
    shift = np.arange(2 * most + 1, dtype=np.int32)
    near = np.pad(b, ((0, 0), (most, most)))
    last = np.tile(np.where(shift >= most, shift - most, np.int32(1 << 20)), (len(a), 1)).astype(np.int32)
    for i in range(a.shape[1]):
        row = last + (near[:, i:i + len(shift)] != a[:, i:i + 1])
        np.minimum(row[:, :-1], last[:, 1:] + 1, out=row[:, :-1])
        last = np.minimum.accumulate(row - shift, axis=1) + shift
    return last[:, most]


@dataclass
class Items:
    """Benchmark items of similar length as rows of word hashes filled up with 0, and what finds them.

    ``keys`` holds their sorted keys per table and ``order`` the items in that
    order. ``grams`` holds, for runs of 1 and of ``GRAM`` words, their sorted
    hashes and which of them occur in items of each size (a row per size).
    """

    ids: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    keys: np.ndarray
    order: np.ndarray
    grams: dict[int, tuple[np.ndarray, np.ndarray]]


def prepared(items: pa.Table) -> list[Items]:
    """Items (item_id, text) made ready for the search, by length class; those without words are left out.

    The longest item of a class has less than twice the words of the shortest.
    """
    classes = []
    length = np.diff(words_of(items.column("text").combine_chunks(), FOLDED).first)
    for level in np.unique(np.frexp(length[length > 0])[1]):
        chosen = items.filter(pa.array((length > 0) & (np.frexp(length)[1] == level)))
        words = words_of(chosen.column("text").combine_chunks(), FOLDED)
        sizes = np.diff(words.first)
        matrix = rows_from(words, words.first[:-1], sizes, int(sizes.max()))
        keys = table_keys(matrix, sizes)
        _, nth_size = np.unique(sizes, return_inverse=True)
        grams = {}
        for gram in (1, GRAM):
            runs = runs_of(words.hashes, gram)
            known, nth = np.unique(runs, return_inverse=True)
            in_size = np.zeros((nth_size.max() + 1, len(known)), bool)
            in_size[np.repeat(nth_size, sizes)[:len(runs)], nth] = True
            grams[gram] = known, in_size
        classes.append(Items(chosen.column("item_id").to_numpy(), sizes, matrix, np.sort(keys, 1), np.argsort(keys, 1), grams))
    return classes


def known_runs(words: Words, gram: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the texts of runs that items hold too, and the number of each such run."""
    runs = runs_of(words.hashes, gram)
    if not len(runs) or not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(known, runs), len(known) - 1)
    at = np.flatnonzero(known[place] == runs)
    return at, place[at]


def likely_windows(words: Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """First words and sizes of the windows that share enough runs with items of their size for a match."""
    seen = {gram: known_runs(words, gram, known) for gram, (known, _) in items.grams.items()}
    starts = []
    sizes = np.unique(items.sizes).tolist()
    for nth, size in enumerate(sizes):
        edits = int(EDITS * size)
        gram = GRAM if size - GRAM + 1 > GRAM * edits else 1
        shared, reach = size - gram + 1 - gram * edits, size - gram
        at, run = seen[gram]
        at = at[items.grams[gram][1][nth][run]]
        low, high = at[shared - 1:] - reach, at[:max(0, len(at) - shared + 1)]
        low = np.maximum(low, words.first[np.searchsorted(words.first, high, "right") - 1])
        low, high = low[low <= high], high[low <= high]
        length = high - low + 1
        starts.append(np.unique(np.repeat(low - np.cumsum(length) + length, length) + np.arange(length.sum())))
    return np.concatenate(starts), np.repeat(sizes, [len(s) for s in starts])


def matches(windows: np.ndarray, sizes: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window number, item number and edits of all pairs that agree in a table and are close enough."""
    pairs = []
    for keys, known, order in zip(table_keys(windows, sizes), items.keys, items.order, strict=True):
        low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, "right")
        window = np.repeat(np.arange(len(keys)), high - low)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        pairs.append(window * len(order) + order[low[window] + nth])
    window, item = np.divmod(np.unique(np.concatenate(pairs)), len(items.ids))
    most = int(EDITS * items.sizes.max())
    at_once = max(1, WORDS_AT_ONCE // (2 * most + 1))
    edits = np.concatenate([np.zeros(0, np.int32), *(
        edit_distance(windows[window[k:k + at_once]], items.words[item[k:k + at_once]], most) for k in range(0, len(window), at_once))])
    good = edits <= (EDITS * items.sizes[item]).astype(np.int64)
    return window[good], item[good], edits[good]


def windows_for(words: Words, items: Items, base: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Likely windows in parts of bounded size: text number from ``base`` on, first word in it, size, word hashes."""
    width = items.words.shape[1]
    starts, sizes = likely_windows(words, items)
    text = np.searchsorted(words.first, starts, "right") - 1
    at_once = max(1, WORDS_AT_ONCE // width)
    for k in range(0, len(starts), at_once):
        part = slice(k, k + at_once)
        yield text[part] + base, starts[part] - words.first[text[part]], sizes[part], rows_from(words, starts[part], sizes[part], width)


def search(waiting: list[tuple[np.ndarray, ...]], items: Items) -> np.ndarray:
    """Finds in windows, as columns: row, item id, first word, words, edits."""
    rows, first, sizes, windows = (np.concatenate(c) for c in zip(*waiting, strict=True))
    window, item, edits = matches(windows, sizes, items)
    return np.array([rows[window], items.ids[item], first[window], items.sizes[item], edits], np.int64)


def find_items(batch: pa.RecordBatch, classes: list[Items]) -> np.ndarray:
    """Finds in a batch of texts, as columns: row, item id, first word, words, edits; the best per row and item."""
    found, base = [np.zeros((5, 0), np.int64)], 0
    queues = [(items, []) for items in classes]
    for part in slices(batch, "text"):
        words = words_of(part.column("text"), FOLDED)
        for items, waiting in queues if len(words.hashes) else []:
            for windows in windows_for(words, items, base):
                waiting.append(windows)
                if sum(w[3].size for w in waiting) > WORDS_AT_ONCE // 2:
                    found.append(search(waiting, items))
                    waiting.clear()
        base += part.num_rows
    found.extend(search(waiting, items) for items, waiting in queues if waiting)
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort((rows[2], rows[4], rows[1], rows[0]))]
    first = np.ones(rows.shape[1], bool)
    first[1:] = (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)
    return rows[:, first]


def item_blocks(benchmark: DataFrame) -> Iterator[list[Items]]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text, each prepared for the workers."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        yield prepared(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents hold benchmark items: doc_id, item_id, first_word, n_words, edits.

    One row per document row and item, for the window with the fewest edits
    (then the first). Words are compared without case and ASCII punctuation; a
    window may differ by insertions, deletions and replacements of up to a fifth
    of the item's words. Null and empty texts or items match nothing; repeated
    rows each count; empty tables give no rows; other columns are ignored.
    """
    ensure_package_on_executors(docs.sparkSession)
    names = ["doc_id", "item_id", "first_word", "n_words", "edits"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, first_word long, n_words long, edits long"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = find_items(batch, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows[0])), *map(pa.array, rows[1:])], names)

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return result


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all columns, that hold no benchmark item."""
    ensure_package_on_executors(docs.sparkSession)
    for block in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[find_items(batch, shared.value)[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, to keep them out of training data."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
