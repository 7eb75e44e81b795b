"""Encode texts into the pieces of a SentencePiece BPE model, and decode them.

The encoder works left to right. For each prefix of a word it stores the one
token that ends the prefix's encoding: among the pieces that an automaton
finds to end there, it is the one that is compatible with the last token of
the prefix before it. Two tokens are compatible if merging their joint text
keeps them apart. The ids are then read backwards from the table.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwire.llm.storage import release_memory
from tapwire.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Encodings of words and token pairs that a worker keeps for later texts. It starts afresh when they are this many, about 30 MB each.
KEPT_WORDS = KEPT_PAIRS = 150_000
#: Longer words are not kept.
LONGEST_KEPT = 32
NEVER = float("inf")


@dataclass(frozen=True)
class Vocabulary:
    """ids and ranks (0 merges first; equal scores share a rank) by piece; ids of the 256 byte pieces; id of the end token."""

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    end: int
    decoded: list[bytes] = field(repr=False)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a model with identity normalisation, byte pieces, and spaces only at the beginning of pieces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain, byte_ids, decoded = {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                decoded.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                decoded.append(b"")
            else:
                plain[piece] = i
                decoded.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in p.lstrip(SPACE) for p in plain):
            raise ValueError("pieces with a space after other characters are not supported")
        scores = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in plain.values()}, reverse=True))}
        return cls(plain, {p: scores[model.get_score(i)] for p, i in plain.items()}, byte_ids, model.eos_id(), decoded)


def merge_all(text: str, ranks: dict[str, int]) -> list[str]:
    """Merge the characters of a text, best piece first and leftmost among equals, until nothing merges."""
    parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
    queue = [(ranks[a + b], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, a, b = heapq.heappop(queue)
        j = after[i]
        if parts[i] != a or j >= len(parts) or parts[j] != b:
            continue
        parts[i], parts[j], after[i] = a + b, "", after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < len(parts) and parts[left] + parts[right] in ranks:
                heapq.heappush(queue, (ranks[parts[left] + parts[right]], left, parts[left], parts[right]))
    return [p for p in parts if p]


class Encoder:
    """Encodes words with a prefix table; remembers the compatibility of token pairs and the encodings of words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        known = re.escape("\n") if "\n" not in vocabulary.ids else ""
        # Nothing merges across character groups, so words fall apart there, and more of them are known from earlier texts.
        groups = [re.escape("".join(sorted(g))) for g in character_groups(vocabulary.ids)]
        runs = [*(f"[{g}]+" for g in groups), f"[^{SPACE}{known}{''.join(groups)}]+"]
        self.words = re.compile(f"{SPACE}*(?:{'|'.join(runs)})|{SPACE}+" + (f"|{known}" if known else ""))
        self.automaton = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            if piece.strip(SPACE) or piece == SPACE:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.edges: dict[str, tuple[list, list]] = {}
        self.compatible_pairs: dict[tuple[str, str], bool] = {}
        self.encoded: dict[str, tuple[int, ...]] = {}

    def _edges(self, piece: str) -> tuple[list, list]:
        """The parts that stand at a piece's left and right edge while it is merged, each with the rank at which it goes up in the next."""
        if piece not in self.edges:
            ranks, sides = self.vocabulary.ranks, ([(piece, NEVER)], [(piece, NEVER)])
            for side, end in zip(sides, (0, -1)):
                while len(part := side[-1][0]) > 1:
                    # The last merge of a part joined the two tokens that remain without the part itself.
                    halves = merge_all(part, {p: r for p in _substrings(part) if (r := ranks.get(p)) is not None and p != part})
                    side.append((halves[end], ranks[part]))
            self.edges[piece] = (sides[0][::-1], sides[1][::-1])
        return self.edges[piece]

    def _compatible(self, a: str, b: str) -> bool:
        """Whether merging a + b leaves a and b as they are: no two parts that meet at their border merge before either goes up in the next."""
        if (known := self.compatible_pairs.get((a, b))) is not None:
            return known
        ranks, left, right, i, j = self.vocabulary.ranks, self._edges(a)[1], self._edges(b)[0], 0, 0
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            rank = ranks.get(x + y, NEVER)
            if rank < x_until and rank <= y_until and rank < NEVER:
                result = False
                break
            if x_until == y_until == NEVER:
                result = True
                break
            i, j = (i + 1, j) if x_until <= y_until else (i, j + 1)
        if len(self.compatible_pairs) >= KEPT_PAIRS:
            self.compatible_pairs.clear()
        self.compatible_pairs[a, b] = result
        return result

    def _tokens(self, text: str) -> list[str]:
        """Tokens of a text with a space at most in front; characters outside the vocabulary stay alone."""
        last: list[str | None] = [None] * len(text)
        compatible = self.compatible_pairs.get
        for end, piece in self.automaton.iter(text):
            if last[end] is None:
                start = end - len(piece)
                if start < 0 or (before := last[start]) is None:
                    last[end] = piece
                elif (fits := compatible((before, piece))) or (fits is None and self._compatible(before, piece)):
                    last[end] = piece
        tokens, at = [], len(text) - 1
        while at >= 0:
            tokens.append(last[at] or text[at])
            at -= len(tokens[-1])
        return tokens[::-1]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a run of spaces and the characters of one group after it."""
        if (known := self.encoded.get(word)) is not None:
            return known
        body = word.lstrip(SPACE)
        spaces = len(word) - len(body)
        tokens = self._tokens((SPACE if spaces else "") + body) if body else []
        if spaces:
            # The last space belongs to the word if they merge; the others merge among themselves, after all other pieces.
            joined = bool(body) and tokens[0] != SPACE
            if spaces > joined:
                tokens = merge_all(SPACE * (spaces - joined), self.vocabulary.ranks) + tokens[bool(body) and not joined :]
        ids, by_byte = self.vocabulary.ids, self.vocabulary.byte_ids
        result = tuple(i for t in tokens for i in ((ids[t],) if t in ids else [by_byte[b] for b in t.encode()]))
        if len(self.encoded) >= KEPT_WORDS:
            self.encoded.clear()
        if len(word) <= LONGEST_KEPT:
            self.encoded[word] = result
        return result

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text and the end id."""
        spaced = SPACE + text.replace(" ", SPACE) if text else ""
        return [*chain.from_iterable(map(self.encode_word, self.words.findall(spaced))), self.vocabulary.end]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.vocabulary.decoded.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def character_groups(pieces: Iterable[str]) -> list[frozenset[str]]:
    """Characters that pieces join, directly or through others, largest group first; no piece holds characters of two groups."""
    groups: list[frozenset[str]] = []
    for joined in {frozenset(body) for piece in pieces if len(body := piece.lstrip(SPACE)) > 1}:
        met = [g for g in groups if not g.isdisjoint(joined)]
        groups = [g for g in groups if g.isdisjoint(joined)] + [joined.union(*met)]
    return sorted(groups, key=lambda g: (-len(g), min(g)))


def _substrings(text: str) -> set[str]:
    return {text[i:j] for i in range(len(text)) for j in range(i + 1, len(text) + 1)}


def _model_path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def piece_ids(text: Column, model: str | None = None) -> Column:
    """Array of ids of a text column; null and empty texts give the end id alone."""
    vocabulary = Vocabulary.read(_model_path(model))

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in columns:
            ids, ends = array("i"), array("i", [0])
            for text in texts:
                ids.extend(encoder.encode(text.as_py() or ""))
                ends.append(len(ids))
            yield pa.ListArray.from_arrays(pa.array(np.frombuffer(ends, np.int32)), pa.array(np.frombuffer(ids, np.int32)))
        del encoder
        release_memory()

    return encode(text)


def encoding_digests(text: Column, model: str | None = None) -> Column:
    """Encode and decode a text column; a struct of n_tokens, ids_sha256 and decoded_sha256."""
    vocabulary = Vocabulary.read(_model_path(model))

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, names = Encoder(vocabulary), [str(i) for i in range(len(vocabulary.decoded))]
        for texts in columns:
            rows = []
            for text in texts:
                ids = encoder.encode(text.as_py() or "")
                rows.append((len(ids), hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids).encode()).hexdigest()))
            counts, by_ids, by_text = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(by_ids, pa.string()), pa.array(by_text, pa.string())],
                                             names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def encoding_report(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Token counts and digests of every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return documents.select("doc_id", encoding_digests(F.col("text"), model).alias("e")).select("doc_id", "e.*")


def encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the documents table with the model in the folder that TOKENIZER_DIR names."""
    return encoding_report(read_table(spark, folder, "documents"))
