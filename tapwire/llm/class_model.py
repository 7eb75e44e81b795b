"""Score texts with a class-based bigram model in the manner of Brown et al.

A token's probability is that of its class after the previous token's class,
times that of the word within its class. Clustering finds the classes in two
steps. First, exchange clustering of units: each unit moves to the class that
raises the likelihood of the training bigrams most, until few move. A unit is a
word that makes up at least ``1 / FREQUENT_PARTS`` of the tokens, or all rarer
words with the same ending. From there on every word moves on its own, in
parallel rounds: each goes to the class that suits its neighbours' classes
best, until a round no longer raises the likelihood.

Words, their counts and their classes grow with the corpus and are never
gathered. Documents are dealt into blocks of a few megabytes and cut into words
once. From then on a block holds the numbers of its words, and receives the
classes and counts of just these.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwire.llm.language_id import is_held_out
from tapwire.llm.storage import discard, write_and_read
from tapwire.llm.words import TextSlice, text_slices
from tapwire.sources.tables import read_table

FREQUENT_PARTS = 5_000
ENDINGS = 256
CLASSES = 40
ROUNDS = 12
#: Parallel rounds end when one raises the log-likelihood of a token by less than this.
LEAST_RISE = 0.002
#: Words that a range has on average, counted in each block.
RANGE_WORDS = 1 << 17
#: Rows of neighbour counts that are compared with all classes at once.
SLICE_ROWS = 1 << 14
#: Counts below this share their gains.
USUAL_COUNTS = 64
BLOCK_BYTES = 16 << 20
#: Tokens that are scored at once; a text is never cut.
SLICE_TOKENS = 1 << 18
#: Pairs of class counts that stand for the overall class frequencies in sparse transitions.
TRANSITION_PRIOR = 50.0
#: The name of the token that ends each text; words have hashes instead.
END = np.uint64(0)


def tokens(text: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of all tokens of a slice, an end after each text; their endings; and where each text's tokens begin."""
    hashes = text.word_hashes()
    endings = (text.hashes(np.maximum(text.starts, text.ends - 2), text.ends) % np.uint64(ENDINGS)).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(text.n_words)))
    return np.insert(hashes, bounds[1:], END), np.insert(endings, bounds[1:], 0), bounds + np.arange(text.n_rows + 1)


@dataclass(frozen=True)
class Units:
    """The frequent words in order of their names; all others go by their ending."""

    frequent: np.ndarray

    def __len__(self) -> int:
        return len(self.frequent) + ENDINGS

    def of(self, names: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.frequent, names), max(0, len(self.frequent) - 1))
        own = self.frequent[at] == names if len(self.frequent) else np.zeros(len(names), bool)
        return np.where(own, at, len(self.frequent) + endings)


def _count_pairs(units: Units):
    """Count which unit follows which in a block's training texts."""

    def pairs(block: pa.Table) -> pa.Table:
        (words,), (endings,), (places,) = _unpacked(block["words"], np.uint64), _unpacked(block["endings"], np.uint8), _unpacked(block["places"], np.int32)
        after = units.of(words, endings.astype(np.int64))[places[: block["trained"][0].as_py()]]
        # A text begins after the end of another, whichever that is.
        keys, counts = np.unique(np.roll(after, 1) * len(units) + after, return_counts=True)
        return pa.table({"before": keys // len(units), "after": keys % len(units), "n": counts})

    return pairs


def _gain(values: np.ndarray, more: np.ndarray) -> np.ndarray:
    """What x log x gains when ``more`` is added to x."""
    log = lambda x: x * np.log(np.maximum(x, 1))
    return log(values + more) - log(values)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """Assign each unit to a class; ``pairs`` counts how often unit j follows unit i."""
    n = len(pairs)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    class_of = np.empty(n, np.int64)
    class_of[order] = np.arange(n) % classes
    member = np.eye(classes)[class_of]
    to_class, from_class = pairs @ member, member.T @ pairs
    table = member.T @ to_class
    for _ in range(rounds):
        moved = 0
        for u in order:
            own, old = pairs[u, u], class_of[u]
            after, before = to_class[u].copy(), from_class[:, u].copy()
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            diagonal = np.diag(table)
            gains = (_gain(table, after).sum(axis=1) + _gain(table, before[:, None]).sum(axis=0)
                     - _gain(diagonal, after) - _gain(diagonal, before) + _gain(diagonal, after + before + own)
                     - _gain(table.sum(axis=1) + before, after.sum() + own) - _gain(table.sum(axis=0) + after, before.sum() + own))
            new = int(gains.argmax()) if gains.max() > gains[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            if new != old:
                to_class[:, old] -= pairs[:, u]
                to_class[:, new] += pairs[:, u]
                from_class[old] -= pairs[u]
                from_class[new] += pairs[u]
                class_of[u] = new
                moved += 1
        if moved * 200 < n:
            break
    return class_of


def _indexed(texts: pa.Table) -> pa.Table:
    """The distinct words of a block in order, and the block's tokens as places among them; training texts stand first."""
    training = np.asarray(texts["training"])
    texts = texts.take(pa.array(np.argsort(~training, kind="stable")))
    parts = []
    for chunk in texts["text"].chunks:
        for _, text in text_slices(chunk):
            names, endings, bounds = tokens(text)
            own, at = np.unique(names, return_inverse=True)
            parts.append((own, at.astype(np.int32), endings.astype(np.uint8), np.diff(bounds)))
    words = np.unique(np.concatenate([p[0] for p in parts]))
    places = np.concatenate([np.searchsorted(words, own).astype(np.int32)[at] for own, at, _, _ in parts])
    # Equal words have equal endings.
    endings = np.empty(len(words), np.uint8)
    endings[places] = np.concatenate([p[2] for p in parts])
    lengths = np.concatenate([p[3] for p in parts])
    ids = texts["doc_id"].combine_chunks()
    return pa.table({"block": texts["block"][:1], "held": [len(words)], "trained": [int(lengths[: training.sum()].sum())], "ids": pa.array([ids.to_pylist()], pa.list_(ids.type))}
                    | {name: pa.array([_packed(values)]) for name, values in (("lengths", lengths), ("words", words), ("endings", endings), ("places", places))})


def index_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Cut all texts of ``documents`` (doc_id, text) into tokens, once for all later steps: a row for each block of documents."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).alias("block")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return write_and_read(documents.select("doc_id", "text", training.alias("training"), block).groupBy("block").applyInArrow(
        _indexed, f"block long, held long, trained long, ids array<{kind}>, lengths binary, words binary, endings binary, places binary"), "indexed-texts")


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes; all first bytes stand before all second ones, and so on, as they are more alike."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> list[np.ndarray]:
    """The numbers of each row."""
    size = np.dtype(kind).itemsize
    return [np.frombuffer(zstandard.decompress(x.as_buffer()), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in column]


def _edges(words: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of words begins among the sorted words of a block, and where the last one ends."""
    return np.concatenate(([0], np.searchsorted(words, np.arange(1, ranges, dtype=np.uint64) << np.uint64(64 - ranges.bit_length() + 1)), [len(words)]))


def _send_counts(ranges: int):
    """How often each word of a block stands in its training texts, a row for every range of words."""

    def sent(block: pa.Table) -> pa.Table:
        (words,), (endings,), (places,) = _unpacked(block["words"], np.uint64), _unpacked(block["endings"], np.uint8), _unpacked(block["places"], np.int32)
        n, edges = np.bincount(places[: block["trained"][0].as_py()], minlength=len(words)), _edges(words, ranges)
        packed = {name: pa.array([_packed(values[start:end]) for start, end in zip(edges, edges[1:])], pa.binary()) for name, values in (("words", words), ("endings", endings), ("n", n))}
        return pa.table({"block": np.full(ranges, block["block"][0].as_py()), "range": np.arange(ranges)} | packed)

    return sent


def _add_up(least: float):
    """Counts over all blocks for the words of one range, a row for each block; ``leads`` marks each known word in one block only.

    The first row also has how many known words there are, and those that occur at least so often.
    """

    def added(found: pa.Table) -> pa.Table:
        names = _unpacked(found["words"], np.uint64)
        words, first, own = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
        totals = np.bincount(own, np.concatenate(_unpacked(found["n"], np.int64)), len(words)).astype(np.int64)
        leads = np.zeros(len(own), np.uint8)
        leads[first] = totals > 0
        cuts, others = np.cumsum([len(n) for n in names])[:-1], len(names) - 1
        packed = {name: pa.array([_packed(part) for part in np.split(values, cuts)], pa.binary()) for name, values in (("totals", totals[own]), ("leads", leads))}
        return pa.table({name: found[name] for name in ("block", "range", "words", "endings")} | packed | {
            "distinct": [int(leads.sum())] + [0] * others, "frequent": pa.array([words[(totals > 0) & (totals >= least)].view(np.int64)] + [[]] * others, pa.list_(pa.int64()))})

    return added


#: Neighbour counts of a block's words in one range of words: for each word how many entries it has, and for each entry its key and how often.
COUNTED = "range long, block long, words binary, classes binary, entries binary, key binary, n binary, table array<long>"


def _count_neighbours(ranges: int):
    """Count which classes follow (key from 0) and precede (key from CLASSES) each word of a block, for every range of words.

    One more row has how often class j follows class i.
    """

    def counted(block: pa.Table, known: pa.Table) -> pa.Table:
        classes = np.concatenate(_unpacked(known.sort_by("range")["classes"], np.uint8))
        (words,), (places,) = _unpacked(block["words"], np.uint64), _unpacked(block["places"], np.int32)
        places = places[: block["trained"][0].as_py()]
        own = classes[places]
        table = np.bincount(own * np.int64(CLASSES) + np.roll(own, -1), minlength=CLASSES * CLASSES)
        cells = places.astype(np.uint32 if len(words) * 2 * CLASSES < 1 << 32 else np.uint64) * (2 * CLASSES)
        cells, counts = np.unique(np.concatenate((cells + np.roll(own, -1), cells + CLASSES + np.roll(own, 1))), return_counts=True)
        at, key = np.divmod(cells, 2 * CLASSES)
        edges = _edges(words, ranges)
        entries = np.bincount(at.astype(np.int64), minlength=len(words)).astype(np.uint8)
        rows = [{"range": -1, "table": table.tolist()}]
        for k, (start, end) in enumerate(zip(edges, edges[1:])):
            part = slice(*np.searchsorted(at, [start, end]))
            rows.append({"range": k, "words": _packed(words[start:end]), "classes": _packed(classes[start:end]), "entries": _packed(entries[start:end]),
                         "key": _packed(key[part].astype(np.uint8)), "n": _packed(counts[part].astype(np.int32))})
        kinds = [(f, {"range": pa.int64(), "block": pa.int64(), "table": pa.list_(pa.int64())}.get(f, pa.binary())) for f in (c.split()[0] for c in COUNTED.split(", "))]
        return pa.Table.from_pylist([row | {"block": block["block"][0].as_py()} for row in rows], pa.schema(kinds))

    return counted


def best_classes(table: np.ndarray, word: np.ndarray, key: np.ndarray, n: np.ndarray, old: np.ndarray) -> np.ndarray:
    """The class that raises the likelihood most for each word, if all others stay.

    ``table`` counts how often class j follows class i; word (from 0, rising),
    key and n are neighbour counts, and old is the present class of each word.
    """
    beside, sizes = np.concatenate((table.T, table)), table.sum(axis=1)
    # Most counts are small, and their gains are the same for all words.
    usual = _gain(beside, np.arange(USUAL_COUNTS)[:, None, None])
    first = np.flatnonzero(np.diff(word, prepend=-1))
    best = np.empty(len(old), np.int64)
    start = 0
    while start < len(old):
        stop = max(start + 1, int(np.searchsorted(first, first[start] + SLICE_ROWS)))
        rows = slice(first[start], first[stop] if stop < len(old) else len(word))
        keys, counts, own, starts = key[rows], n[rows], old[start:stop], first[start:stop] - first[start]
        each = usual[np.minimum(counts, USUAL_COUNTS - 1), keys]
        rare = counts >= USUAL_COUNTS
        each[rare] = _gain(beside[keys[rare]], counts[rare, None])
        at = own[word[rows] - start]
        each[np.arange(len(keys)), at] = _gain(beside[keys, at] - counts, counts)
        gains, every = np.add.reduceat(each, starts), np.arange(len(own))
        total = np.add.reduceat(np.where(keys < CLASSES, counts, 0), starts)
        without = np.tile(sizes, (len(own), 1))
        without[every, own] -= total
        gains -= 2 * _gain(without, total[:, None])
        # An empty class would draw words of all kinds at once, as they move in parallel.
        gains[:, sizes == 0] = -np.inf
        found = gains.argmax(axis=1)
        best[start:stop] = np.where(gains[every, found] > gains[every, own] + 1e-6, found, own)
        start = stop
    return best


def _alike(key: np.ndarray, n: np.ndarray, old: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each word the first one with the same class and neighbours, which moves alike; many words that occur once share theirs."""
    first = np.cumsum(entries) - entries
    once = np.flatnonzero((entries == 2) & (np.add.reduceat(n, first) == 2))
    at = first[once]
    _, one, of = np.unique((old[once] * 2 * CLASSES + key[at]) * 2 * CLASSES + key[at + 1], return_index=True, return_inverse=True)
    alike = np.arange(len(old))
    alike[once] = once[one][of]
    return alike


def _move_words(table: np.ndarray):
    """Classes for the words of one range, a row for each block, from the counts of all blocks."""

    def moved(found: pa.Table) -> pa.Table:
        names = _unpacked(found["words"], np.uint64)
        join = lambda name, kind: np.concatenate(_unpacked(found[name], kind))
        words, own = np.unique(np.concatenate(names), return_inverse=True)
        pairs, to = np.unique(np.repeat(own, join("entries", np.uint8)) * (2 * CLASSES) + join("key", np.uint8), return_inverse=True)
        counts = np.bincount(to, join("n", np.int32), len(pairs)).astype(np.int64)
        new = np.empty(len(words), np.uint8)
        new[own] = join("classes", np.uint8)
        # Words of held-out texts only have no neighbours to go by.
        known, word, entries = np.unique(pairs // (2 * CLASSES), return_inverse=True, return_counts=True)
        if len(known):
            key, old = pairs % (2 * CLASSES), new[known].astype(np.int64)
            alike = _alike(key, counts, old, entries)
            first, of = np.unique(alike, return_inverse=True)
            chosen = np.zeros(len(known), bool)
            chosen[first] = True
            rows = chosen[word]
            new[known] = best_classes(table, np.repeat(np.arange(len(first)), entries[first]), key[rows], counts[rows], old[first])[of]
        new = new[own]
        classes = [_packed(part) for part in np.split(new, np.cumsum([len(n) for n in names])[:-1])]
        return pa.table({"block": found["block"], "range": found["range"], "classes": pa.array(classes, pa.binary())})

    return moved


def log_likelihood(table: np.ndarray) -> float:
    """What the classes add to the log-likelihood of the training tokens."""
    each = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return each(table) - each(table.sum(axis=0)) - each(table.sum(axis=1))


def _first_classes(units: Units, class_of: np.ndarray):
    """The class of each word's unit, for the words of a block."""

    def classed(block: pa.Table) -> pa.Table:
        (words,), (endings,) = _unpacked(block["words"], np.uint64), _unpacked(block["endings"], np.uint8)
        return pa.table({"block": block["block"], "range": [0], "classes": pa.array([_packed(class_of[units.of(words, endings.astype(np.int64))].astype(np.uint8))])})

    return classed


def cluster_words(blocks: DataFrame, ranges: int, units: Units, class_of: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Move every word from the class of its unit to better ones: classes by block and range, and how often class j follows class i.

    Blocks send the neighbour counts of their words to the task of each range of
    words, and get the new classes back, both as packed arrays.
    """
    classes = blocks.select("block", "words", "endings").groupBy("block").applyInArrow(_first_classes(units, class_of), "block long, range long, classes binary")
    best = None
    while True:
        found = write_and_read(blocks.select("block", "trained", "words", "places").groupBy("block").cogroup(classes.groupBy("block")).applyInArrow(_count_neighbours(ranges), COUNTED), "neighbour-classes")
        table = np.zeros(CLASSES * CLASSES)
        for at, n in found.where("table is not null").select(F.posexplode("table").alias("at", "n")).groupBy("at").agg(F.sum("n")).collect():
            table[at] = n
        table = table.reshape(CLASSES, CLASSES)
        likelihood = log_likelihood(table)
        rise = likelihood - best[0] if best else np.inf
        if rise > 0:
            if best:
                discard(best[1])
            best = likelihood, found, table
        else:
            discard(found)
        if rise <= LEAST_RISE * table.sum() or not table.any():
            return best[1].where("table is null").select("block", "range", "classes"), best[2]
        classes = found.where("table is null").drop("table").groupBy("range").applyInArrow(_move_words(table), "block long, range long, classes binary")


@dataclass(frozen=True)
class ClassModel:
    """log10 of the transitions; tokens and distinct words per class and in all; the classes of text ends and, by ending, of unknown words."""

    transitions: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    words: int
    end_class: int
    unknown: np.ndarray

    def score(self, lengths: np.ndarray, places: np.ndarray, endings: np.ndarray, totals: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Per text: tokens, known tokens, unigram score and model score, given its tokens' places among words with their endings, counts and classes."""
        classes = np.where(totals > 0, classes, self.unknown[endings])
        base = np.log10((totals + 1) / (self.tokens + self.words + 1))
        within = np.log10((totals + 1) / (self.class_tokens + self.class_words + 1)[classes])
        bounds, parts = np.concatenate(([0], np.cumsum(lengths))), []
        start = 0
        while start < len(lengths):
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE_TOKENS, "right")) - 1)
            at, first = places[bounds[start] : bounds[stop]], bounds[start:stop] - bounds[start]
            own = classes[at]
            before = np.concatenate(([0], own[:-1]))
            before[first] = self.end_class
            parts.append([np.add.reduceat(values, first) for values in ((totals > 0).astype(np.int64)[at], base[at], self.transitions[before, own] + within[at])])
            start = stop
        return [lengths, *map(np.concatenate, zip(*parts))]


def _known_words(known: pa.Table) -> pa.Table:
    """The words that a block leads, one row each."""
    words, endings, totals, leads, classes = (np.concatenate(_unpacked(known[c], kind)) for c, kind in KNOWN.items())
    own = leads > 0
    return pa.table({"word": words[own].view(np.int64), "ending": endings[own].astype(np.int64), "n": totals[own], "class": classes[own].astype(np.int32)})


#: What is known of a block's words in one range, as packed numbers.
KNOWN = {"words": np.uint64, "endings": np.uint8, "totals": np.int64, "leads": np.uint8, "classes": np.uint8}


def fit(blocks: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Fit the model on the training texts of ``index_texts``; also return what is known of each block's words."""
    held, total = blocks.agg(F.coalesce(F.sum("held"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()
    ranges = 1 << (held // RANGE_WORDS).bit_length()
    sent = blocks.select("block", "trained", "words", "endings", "places").groupBy("block").applyInArrow(_send_counts(ranges), "block long, range long, words binary, endings binary, n binary")
    counts = write_and_read(sent.groupBy("range").applyInArrow(
        _add_up(total / FREQUENT_PARTS), "block long, range long, words binary, endings binary, totals binary, leads binary, distinct long, frequent array<long>"), "word-counts")
    distinct = counts.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    frequent = np.asarray(counts.select(F.explode("frequent").alias("word")).toArrow()["word"], np.int64)
    units = Units(np.sort(frequent.view(np.uint64)))
    found = blocks.select("block", "trained", "words", "endings", "places").groupBy("block").applyInArrow(_count_pairs(units), "before long, after long, n long").groupBy("before", "after").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros((len(units), len(units)))
    pairs[np.asarray(found["before"]), np.asarray(found["after"])] = np.asarray(found["n"])
    classes, table = cluster_words(blocks, ranges, units, exchange_classes(pairs))
    known = write_and_read(counts.join(classes, ["block", "range"]).select("block", "range", *KNOWN), "known-words")
    discard(counts)
    discard(classes)
    class_tokens, of_ending, end_class = np.zeros(CLASSES), np.zeros((ENDINGS, CLASSES)), 0
    sums = F.sum("n"), F.count("*"), F.count_if(F.col("word") == int(END))
    for own, ending, n, several, end in known_words(known).groupBy("class", "ending").agg(*sums).collect():
        class_tokens[own] += n
        of_ending[ending, own] = several
        end_class = own if end else end_class
    class_words = of_ending.sum(axis=0)
    # An unknown word takes the class of most words with its ending.
    unknown = np.where(of_ending.any(axis=1), of_ending.argmax(axis=1), class_words.argmax())
    likely = (class_tokens + 1) / (class_tokens + 1).sum()
    transitions = (table + TRANSITION_PRIOR * likely) / (table.sum(axis=1, keepdims=True) + TRANSITION_PRIOR)
    return ClassModel(np.log10(transitions), class_tokens, class_words, total, distinct, end_class, unknown), known


def known_words(known: DataFrame) -> DataFrame:
    """The table of all training words: word, ending, n, class."""
    return known.groupBy("block").applyInArrow(_known_words, "word long, ending long, n long, class int")


def train(training: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Fit the model on all texts of ``training`` (doc_id, text); also return the table of words (word, ending, n, class)."""
    model, known = fit(index_texts(training, F.lit(True)))
    return model, known_words(known)


def _look_up(block: pa.Table, found: pa.Table) -> pa.Table:
    """Counts and classes for the words of a block, given those that the model knows."""
    (words,) = _unpacked(block["words"], np.uint64)
    totals, classes = np.zeros(len(words), np.int64), np.zeros(len(words), np.uint8)
    at = np.searchsorted(words, np.asarray(found["word"], np.int64).view(np.uint64))
    totals[at], classes[at] = np.asarray(found["n"]), np.asarray(found["class"])
    return pa.table({"block": block["block"], "range": [0], "totals": pa.array([_packed(totals)]), "classes": pa.array([_packed(classes)])})


def _block_words(block: pa.Table) -> pa.Table:
    (words,) = _unpacked(block["words"], np.int64)
    return pa.table({"block": np.full(len(words), block["block"][0].as_py()), "word": words})


def score_texts(documents: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """Score every text with a model of other texts: doc_id, n_tokens, n_known, base_score, score; a null text has only its end."""
    blocks = index_texts(documents, F.lit(False))
    own = blocks.select("block", "words")
    found = own.groupBy("block").applyInArrow(_block_words, "block long, word long").join(words, "word").select("block", "word", "n", "class")
    return score_blocks(blocks, model, own.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_look_up, "block long, range long, totals binary, classes binary"))


def score_blocks(blocks: DataFrame, model: ClassModel, known: DataFrame) -> DataFrame:
    """Score every text of ``index_texts``, given counts and classes of each block's words."""
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def scored(block: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("range")
        totals, classes = (np.concatenate(_unpacked(known[c], KNOWN[c])) for c in ("totals", "classes"))
        (lengths,), (places,), (endings,) = _unpacked(block["lengths"], np.int64), _unpacked(block["places"], np.int32), _unpacked(block["endings"], np.uint8)
        columns = model.score(lengths, places, endings, totals, classes)
        return pa.table([block["ids"].combine_chunks().flatten(), *map(pa.array, columns)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return blocks.select("block", "ids", "lengths", "endings", "places").groupBy("block").cogroup(known.select("block", "range", "totals", "classes").groupBy("block")).applyInArrow(
        scored, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def score_report(documents: DataFrame) -> DataFrame:
    """Train on six sevenths of the documents and score all of them, one row each."""
    held_out = F.coalesce(is_held_out(7, 2), F.lit(False))
    blocks = index_texts(documents, ~held_out)
    model, known = fit(blocks)
    return score_blocks(blocks, model, known).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents table."""
    return score_report(read_table(spark, folder, "documents"))
