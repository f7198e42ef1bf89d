"""Score text quality by the labels of the nearest known documents in a latent-semantic space.

A text becomes counts of its words, of neighbouring character classes and of
words that repeat the word before them. Words are hashed into ``BUCKETS`` terms;
scripts that may write without blanks also count their runs of letters there.
Weighted by rarity and projected on the leading singular directions of a labelled
sample, it is compared with every labelled vector by exact cosine, block by
block; the nearest ones vote, weighted by similarity. The labelled vectors are
broadcast; ``LABELLED`` bounds their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.tables import read_table
from riskloom.llm.words import mixed, slices, text_bytes, words_of
from riskloom.session import ensure_package_on_executors

LABELLED = 4096
DIRECTIONS = 64
NEIGHBOURS = 9
ACCEPTED = 0.7

#: Character classes: 12 groups of small letters, capitals, digits, other letters, blank, line end, 8 groups of signs.
CLASSES = 25
CLASS_OF = np.array([
    16 if b == 10 else 15 if b <= 32 else 14 if b >= 128 else 13 if chr(b).isdigit() else 12 if chr(b).isupper()
    else b % 12 if chr(b).islower() else 17 + b % 8 for b in range(256)])
FORMS = CLASSES * CLASSES + CLASSES  # terms for how a text is written
BUCKETS = 1024  # terms for its words
TERMS = FORMS + BUCKETS
LETTER_RUN = 6  # bytes: two letters of most East Asian scripts, three Cyrillic or Greek ones
ROWS_AT_ONCE = 512


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts per text of each pair of neighbouring character classes, repeated words by first letter, and hashed words."""
    data, offsets = text_bytes(column)
    n = len(column)
    if not len(data):
        return np.zeros((n, TERMS), np.float32)
    kinds = CLASS_OF[data]
    text = np.repeat(np.arange(n), np.diff(offsets))
    within = text[1:] == text[:-1]
    pairs = (text[:-1] * TERMS + kinds[:-1] * CLASSES + kinds[1:])[within]
    words = words_of(column)
    of = words.text_of()
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])) + 1
    repeats = of[again] * TERMS + CLASSES * CLASSES + kinds[words.starts[again]]
    worded = of * TERMS + FORMS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    run = np.flatnonzero(data[:max(0, len(data) - LETTER_RUN + 1)] >= 0xC0)  # first bytes of letters beyond ASCII
    run = run[text[run] == text[run + LETTER_RUN - 1]]
    letters = np.zeros(len(run), np.uint64)
    for i in range(LETTER_RUN):
        letters = letters << np.uint64(8) | data[run + i]
    lettered = text[run] * TERMS + FORMS + (mixed(letters) % np.uint64(BUCKETS)).astype(np.int64)
    return np.bincount(np.concatenate([pairs, repeats, worded, lettered]), minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)


def scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Term weights of texts; the forms and the words of a text count alike, however many there are."""
    values = np.log1p(counts) * rarity
    return np.concatenate([scaled(values[:, :FORMS]), scaled(values[:, FORMS:])], 1)


@dataclass
class QualityModel:
    """Term weights, latent directions, and the labelled vectors with their labels."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return scaled(weighted(counts, self.rarity) @ self.directions)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Share of good labels among the nearest vectors, weighted by cosine; without any, the overall share."""
        k = min(NEIGHBOURS, len(self.labels))
        scores = np.empty(len(texts))
        for start in range(0, len(texts), ROWS_AT_ONCE):
            cosines = self.embed(term_counts(texts.slice(start, ROWS_AT_ONCE))) @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weights = np.maximum(np.take_along_axis(cosines, near, 1), 0)
            votes = (weights * self.labels[near]).sum(1) + 1e-6 * self.labels.mean()
            scores[start:start + ROWS_AT_ONCE] = votes / (weights.sum(1) + 1e-6)
        return np.clip(scores, 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> QualityModel | None:
    """Learn from at most ``labelled`` rows of labels (doc_id, quality); None if no document has one.

    The rows are drawn by a hash of their id. Only counts of terms, not texts,
    reach the driver.
    """
    ensure_package_on_executors(docs.sparkSession)
    sample = labels.where("quality IS NOT NULL").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                rows = [r.tobytes() for k in range(0, len(texts), ROWS_AT_ONCE) for r in term_counts(texts.slice(k, ROWS_AT_ONCE)).astype(np.uint32)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality").cast(pa.float64()), pa.array(rows, pa.binary())],
                    ["doc_id", "quality", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInArrow(
        count, f"doc_id {kind}, quality double, counts binary").toArrow().sort_by("doc_id")
    if not found.num_rows:
        return None
    counts = np.frombuffer(b"".join(found.column("counts").to_pylist()), np.uint32).reshape(-1, TERMS).astype(np.float32)
    rarity = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    values = weighted(counts, rarity)
    _, directions = np.linalg.eigh(values.T @ values)  # the right singular vectors of the values, the leading ones last
    model = QualityModel(rarity, directions[:, -DIRECTIONS:].copy(), np.zeros(0), found.column("quality").to_numpy())
    model.vectors = model.embed(counts)
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All columns and rows of the documents and a ``quality_score`` from 0 to 1.

    Null and empty texts get the overall share of good labels; without a model
    every score is 1. A column named quality_score is replaced.
    """
    docs = docs.drop("quality_score")
    if model is None:
        return docs.withColumn("quality_score", F.lit(1.0))
    ensure_package_on_executors(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = pa.array(shared.value.score(part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "quality_score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())])
    return docs.mapInArrow(run, schema)


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"))
