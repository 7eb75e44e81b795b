"""Drop lines that many documents share, keeping each in one document.

Lines are named by 128-bit hashes and counted over all documents. The shared
ones go into an index in shards, each built by a task of its own: a minimal
perfect hash gives every line a place of its own in arrays of fingerprints,
counts and last documents. Documents look up their lines in these arrays where
they are, so no text and no line moves.

The index takes about 21 bytes for each shared line. Beyond ``MOST_LINES`` of them
it is not sent to every task. Documents are then dealt into blocks, and each
block gets an index of just its own lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tapwire.llm.storage import write_and_read
from tapwire.llm.words import mix
from tapwire.sources.tables import read_table

SPACES = " \t\n\v\f\r"
LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3
MOST_LINES = 4_000_000
SHARD_LINES = 250_000
BLOCK_BYTES = 16 << 20
#: Stands for a missing doc_id: below all others.
NO_ID = np.iinfo(np.int64).min
RESULT = ["doc_id", "n_lines", "n_dropped", "most_documents", "text"]


def long_lines(text: str) -> tuple[list[int], list[bytes]]:
    """Places of a text's long lines, and their hashes without white space around them and with A-Z in lower case."""
    at, hashes = [], []
    for i, line in enumerate(text.split("\n")):
        if len(line) >= LEAST_LENGTH and len(key := line.strip(SPACES)) >= LEAST_LENGTH:
            at.append(i)
            hashes.append(xxh3_128_digest(key.encode().lower()))
    return at, hashes


def _as_keys(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def _ids(batch: pa.RecordBatch) -> list[int]:
    return batch["doc_id"].cast(pa.int64()).fill_null(int(NO_ID)).to_pylist()


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each line, and the last of them, for every batch."""
    for batch in batches:
        counts, last = Counter(), {}
        for doc, text in zip(_ids(batch), batch["text"]):
            for line in set(long_lines(text.as_py() or "")[1]):
                counts[line] += 1
                last[line] = max(doc, last.get(line, doc))
        keys = _as_keys(list(counts)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(counts.values(), pa.int64()), pa.array([last[k] for k in counts], pa.int64())], names=["a", "b", "n", "last"])


@dataclass(frozen=True)
class LineArrays:
    """Arrays with a place for each key, and the minimal perfect hash that finds it.

    The hash has levels of bits. A key belongs to the first level where it alone
    hits its bit; its place is the number of set bits before that one.
    """

    ends: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, last: np.ndarray) -> LineArrays:
        """keys: distinct rows of two 64-bit numbers."""
        ends, levels, rest = [0], [], keys
        while len(rest):
            words = len(rest) // 32 + 1
            at = _place(rest, len(levels), words)
            alone = np.bincount(at, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            ends.append(ends[-1] + words)
            rest = rest[~alone[at]]
        empty = cls(np.array(ends), np.concatenate([np.empty(0, np.uint64), *levels]), *[np.empty(0)] * 3)
        order = np.empty(len(keys), np.int64)
        order[empty.places(keys)] = np.arange(len(keys))
        return cls(empty.ends, empty.bits, keys[order, 0], counts[order].astype(np.int64), last[order].astype(np.int64))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place; for a key that isn't in the index, any place or -1."""
        before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)
        found, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.ends, self.ends[1:])):
            at = _place(keys[rest], level, end - start)
            word, bit = self.bits[start + at // 64], np.uint64(1) << (at % 64).astype(np.uint64)
            hit = (word & bit) > 0
            found[rest[hit]] = before[start + at[hit] // 64] + np.bitwise_count(word[hit] & (bit[hit] - np.uint64(1)))
            rest = rest[~hit]
        return found

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and last document of each key; a count of 0 for keys that aren't in the index."""
        if not len(self.fingerprints):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        at = self.places(keys)
        known = (at >= 0) & (self.fingerprints[at] == keys[:, 0])
        return np.where(known, self.counts[at], 0), self.last[at]


def _place(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return (mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(words * 64)).astype(np.int64)


@dataclass(frozen=True)
class LineIndex:
    """Shards of arrays; the upper half of a key's second number picks one."""

    shards: list[LineArrays]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts, last = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        shard = (keys[:, 1] >> np.uint64(32)) % np.uint64(len(self.shards))
        for k, arrays in enumerate(self.shards):
            own = shard == k
            counts[own], last[own] = arrays.find(keys[own])
        return counts, last

    def without_repeats(self, documents: pa.RecordBatch | pa.Table) -> list:
        """Columns of the result: each document without the lines that a later one keeps."""
        ids, found = _ids(documents), [long_lines(text.as_py() or "") for text in documents["text"]]
        counts, last = self.find(_as_keys([h for _, hashes in found for h in hashes]))
        rows, first = [], 0
        for doc, text, (at, _) in zip(ids, documents["text"], found):
            own = slice(first, first := first + len(at))
            text, dropped = text.as_py() or "", {at[i] for i in np.flatnonzero((counts[own] > 0) & (last[own] != doc))}
            n_lines = text.count("\n") + 1
            if dropped:
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped)
            rows.append((n_lines, len(dropped), int(counts[own].max(initial=0)), text))
        return [documents["doc_id"], *map(pa.array, list(zip(*rows)) or [()] * 4, [pa.int64()] * 3 + [pa.string()])]


def _columns_of(lines: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    a, b, n, last = (np.asarray(lines[c], np.int64) for c in ("a", "b", "n", "last"))
    return np.stack([a, b], axis=1).view(np.uint64), n, last


def _shard(lines: pa.Table) -> pa.Table:
    """The arrays of one shard, as bytes in a row."""
    arrays = LineArrays.build(*_columns_of(lines))
    return pa.table({"shard": lines["shard"][:1]} | {f.name: pa.array([getattr(arrays, f.name).tobytes()], pa.binary()) for f in fields(arrays)})


def build_index(shared: DataFrame, lines: int) -> LineIndex:
    """Build the shards in as many tasks, for a table of so many lines (a, b, n, last)."""
    shards = lines // SHARD_LINES + 1
    own = (F.shiftrightunsigned("b", 32) % shards).alias("shard")
    built = shared.select("*", own).groupBy("shard").applyInArrow(_shard, "shard long, " + ", ".join(f"{f.name} binary" for f in fields(LineArrays))).collect()
    found = {r.shard: LineArrays(*(np.frombuffer(r[f.name], np.uint64 if f.name in ("bits", "fingerprints") else np.int64) for f in fields(LineArrays))) for r in built}
    return LineIndex([found.get(k, LineArrays.build(np.empty((0, 2), np.uint64), np.empty(0), np.empty(0))) for k in range(shards)])


def _lines_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [long_lines(text.as_py() or "")[1] for text in batch["text"]]
        keys = _as_keys([h for hashes in found for h in hashes]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.asarray(batch["block"]), list(map(len, found)))), pa.array(keys[:, 0]), pa.array(keys[:, 1])], names=["block", "a", "b"])


def drop_repeated_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_lines: int = MOST_LINES) -> DataFrame:
    """Drop each line that many documents hold from all of them but the last: doc_id, n_lines, n_dropped, most_documents, text.

    Lines end at ``\\n``. Two are the same if they are so without white space
    around them and with A-Z in lower case. Lines of under 20 code points stay.
    The last document is that with the largest doc_id; it keeps all its copies of
    a line, and so do repeated rows of that id. A row without an id counts as a
    document before all others. n_lines counts the lines before dropping, and
    most_documents says how many documents hold the most common indexed line of
    the text. A null or empty text is one empty line. Other columns are left out.
    """
    texts = documents.select("doc_id", "text")
    counted = texts.mapInArrow(_count_lines, "a long, b long, n long, last long").groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    shared = write_and_read(counted.where(F.col("n") >= least_documents), "shared-lines")
    lines = shared.count()
    result = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_lines long, n_dropped long, most_documents long, text string"
    if lines <= most_lines:
        index = build_index(shared, lines)

        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(index.without_repeats(batch), names=RESULT)

        return texts.mapInArrow(kept, result)

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)))
    own = dealt.mapInArrow(_lines_of_blocks, "block long, a long, b long").distinct().join(shared, ["a", "b"])

    def kept_in_block(block: pa.Table, known: pa.Table) -> pa.Table:
        return pa.table(LineIndex([LineArrays.build(*_columns_of(known))]).without_repeats(block), names=RESULT)

    return dealt.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(kept_in_block, result)


def line_report(documents: DataFrame) -> DataFrame:
    """What remains of every document, as a digest: doc_id, n_lines, n_dropped, most_documents, kept_sha256."""
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", "most_documents", F.sha2("text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated lines from the documents table."""
    return line_report(read_table(spark, folder, "documents"))
