"""Encode and decode texts with a public BPE vocabulary, reusing work on shared passages.

Texts are cut into content-defined chunks: a rolling hash over the last bytes
picks cut points among the blanks, so a passage that occurs in several
documents falls into the same chunks everywhere but at its edges. A worker
encodes each distinct chunk once and each distinct word in it once. Where two
chunks meet, the words around the cut are encoded together; if the outcome
differs from the parts, the chunks are encoded as one text, so the ids always
equal those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.tables import read_table
from riskloom.llm.words import slices
from riskloom.session import ensure_package_on_executors

ROLL_BYTES = 8
CHUNK_BLANKS = 64
CACHED_CHUNKS = 20_000
CACHED_WORDS = 250_000
LEARNED_WORDS = 4_096  # encoded in one go, which bounds the tokenizer's own memory
MARK = b"\x01"
BLANKS = bytes.maketrans(b"\t\n\r", b"   ")


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions of the blanks where a text is cut, from its UTF-8 bytes (blanks are 0x20).

    A blank is a cut when the polynomial hash of the ``ROLL_BYTES`` bytes before
    it is 0 modulo ``CHUNK_BLANKS``: one blank in so many, wherever the text is.
    """
    at = np.flatnonzero(data[ROLL_BYTES:] == 32) + ROLL_BYTES
    rolled = np.zeros(len(at), np.uint64)
    for back in range(ROLL_BYTES, 0, -1):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + data[at - back] + np.uint64(1)
    return at[(rolled >> np.uint64(40)) % np.uint64(CHUNK_BLANKS) == 0]


class ChunkCoder:
    """Encodes texts with one tokenizer; the ids of known words and chunks are kept, packed, as bytes."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {b"": b""}
        self.chunks: dict[bytes, bytes] = {}
        marked = self.whole(b"a " + MARK + b" b")
        if len(marked) != 12 or marked[:4] + marked[8:] != self.whole(b"a b"):
            raise ValueError("the vocabulary must drop white space between words")
        self.mark_id = int.from_bytes(marked[4:8], "little")
        self.pieces = None
        if self.tokenizer.decoder is None:
            size = self.tokenizer.get_vocab_size()
            self.pieces = pa.array([self.tokenizer.id_to_token(i) or "" for i in range(size)], pa.string())

    def whole(self, text: bytes) -> bytes:
        """Ids of a text encoded as it stands, as little-endian 32-bit integers."""
        found = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found[0].ids, "<u4").tobytes()

    def learn(self, words: list[bytes]) -> None:
        """Encode new words in long texts, with a mark between them, and keep each one's ids."""
        self.words.update((w, self.whole(w)) for w in words if MARK in w)
        plain = [w for w in words if MARK not in w]
        for first in range(0, len(plain), LEARNED_WORDS):
            words = plain[first:first + LEARNED_WORDS]
            ids = self.whole((b" " + MARK + b" ").join(words))
            ends = 4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.mark_id)
            starts = [0, *(ends + 4).tolist()]
            spans = map(slice, starts, [*ends.tolist(), len(ids)])
            self.words.update(zip(words, map(ids.__getitem__, spans), strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of every text, equal to those of encoding it whole."""
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        if len(self.words) > CACHED_WORDS:
            self.words = {b"": b""}
        cut = []
        for text in texts:
            ends = [0, *chunk_ends(np.frombuffer(text, np.uint8)).tolist(), len(text)]
            cut.append([text[a:b] for a, b in zip(ends, ends[1:])])
        split = {c: c.split(b" ") for chunks in cut for c in chunks if c not in self.chunks}
        known = self.words
        new = list({w for words in split.values() for w in words if w not in known})
        if new:
            self.learn(new)
        self.chunks.update({c: b"".join(map(known.__getitem__, words)) for c, words in split.items()})
        joins = {(a[a.rfind(b" ") + 1:], b[1:].partition(b" ")[0]) for chunks in cut for a, b in zip(chunks, chunks[1:])}
        apart = self.disagreeing([(a, b) for a, b in joins if a and b])
        return [b"".join(self.repaired(chunks, apart) if apart else map(self.chunks.__getitem__, chunks))
                for chunks in cut]

    def disagreeing(self, joins: list[tuple[bytes, bytes]]) -> set[tuple[bytes, bytes]]:
        """The pairs of neighbouring words whose ids, encoded together, differ from the words' own.

        All pairs are encoded as one text first; only when that differs from
        the words' ids in a row is each pair looked at by itself.
        """
        ids = self.words
        # words of chunks encoded before the last clearing are unknown again
        self.learn(list({w for pair in joins for w in pair if w not in ids}))
        if self.whole(b" ".join([w for pair in joins for w in pair])) == b"".join([ids[w] for pair in joins for w in pair]):
            return set()
        return {(a, b) for a, b in joins if self.whole(a + b" " + b) != ids[a] + ids[b]}

    def repaired(self, chunks: list[bytes], apart: set[tuple[bytes, bytes]]) -> list[bytes]:
        """Ids of a text's chunks, encoding as one text those whose join changes the ids."""
        runs = chunks[:1]
        for a, b in zip(chunks, chunks[1:]):
            if (a[a.rfind(b" ") + 1:], b[1:].partition(b" ")[0]) in apart:
                runs[-1] += b
            else:
                runs.append(b)
        return [self.chunks[r] if r in self.chunks else self.whole(r) for r in runs]

    def decode(self, packed: list[bytes]) -> pa.Array:
        """The text that the tokenizer gives for each run of packed ids."""
        if self.pieces is None:
            ids = [np.frombuffer(p, "<u4").tolist() for p in packed]
            return pa.array([self.tokenizer.decode(i, skip_special_tokens=False) for i in ids], pa.string())
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
        pieces = self.pieces.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), " ")


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids and decoded text of every document.

    Returns doc_id, token_ids (little-endian unsigned 32-bit integers, packed)
    and decoded. Ids are those of the whole text without special tokens added,
    truncation or padding. A null or blank text has no ids and decodes to an
    empty text; repeated rows are each encoded; an empty table gives no rows;
    other columns are ignored. No shuffle; a worker's caches are bounded.
    """
    ensure_package_on_executors(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = None
        for batch in batches:
            coder = coder or ChunkCoder(tokenizer_json)
            for part in slices(batch, "text"):
                texts = [(t or "").encode().translate(BLANKS) for t in part.column("text").to_pylist()]
                packed = coder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(packed, pa.binary()), coder.decode(packed)],
                    ["doc_id", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids binary, decoded string")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document, to compare tokenizer runs."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return coded.selectExpr(
        "doc_id", "CAST(octet_length(token_ids) / 4 AS BIGINT) AS n_tokens", "sha2(token_ids, 256) AS ids_sha256",
        "sha2(CAST(decoded AS BINARY), 256) AS decoded_sha256")
