"""Each operator on small rows made up for the test, odd ones among them, against plain Python or an exact round trip."""

import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tapwire.llm import (chat_format, class_model, jaccard_join, language_id, license_scan, piece_encoding, quality_rules, source_mix,
                         toxicity, vector_duplicates)
from tapwire.llm.words import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, score string, root long"
ODD = [None, "", " \n\t ", "Ünïcode", "12 34", "a b", "x" * 3000, "same line\nsame line\nother line\n\n", "# | $ %% <b>"]


def texts():
    pick = random.Random(5)
    names = ["".join(pick.choice("abcdeiorst") for _ in range(pick.randint(1, 7))) for _ in range(400)]
    plain = [" ".join(pick.choice(names) for _ in range(pick.randint(3, 120))) for _ in range(60)]
    near = []
    for text in plain[:25]:
        words = text.split()
        words[pick.randrange(len(words))] = "CHANGED"
        near.append(" ".join(words))
    return [*ODD, *plain, *near, *plain[:5], *plain[:1] * 6]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], (None, "a", "b", "c")[i % 4], "clash", "clash", -1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_equal_brute_force(documents):
    sets = []
    for text in texts():
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    root = list(range(len(sets)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_components(documents).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_long_near_duplicates_link_whatever_their_sketch_lengths(spark):
    pick = random.Random(6)
    base = [f"w{pick.randrange(10**6)}" for _ in range(1200)]
    # Sets of 1,196, 1,016 and 846 shingles: neighbours share 85 % and 83 %, the first and the last 71 %; the fourth shares a passage only.
    rows = [(3, base), (7, base[:1020]), (9, base[:850]), (12, base[:300] + [f"v{i}" for i in range(900)])]
    texts = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_components(texts).collect()}
    assert got == {3: 3, 7: 3, 9: 3, 12: 12}


def test_only_texts_in_candidate_pairs_are_cut_again(monkeypatch):
    cut, whole = [], jaccard_join.shingle_sets
    monkeypatch.setattr(jaccard_join, "shingle_sets", lambda texts: cut.extend(texts.to_pylist()) or whole(texts))
    batch = pa.RecordBatch.from_pydict({"doc_id": [5, None, 1 << 33, 9], "text": ["a b c", "d e f", "g h i", "j k l"]})
    every, wanted = np.full(1 << 20, np.uint64(2**64 - 1)), np.zeros(1 << 20, np.uint64)
    wanted[[5, 1 << 16]] = 1
    (found,) = jaccard_join._chosen_sets(every, wanted)(iter([batch]))
    assert cut == ["a b c", "g h i"] and found.num_rows == 2


def test_class_model_counts_and_unigram_scores(documents):
    tokens = [[*words(t), None] for t in texts()]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(tokens))]
    counts = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    total = sum(counts.values())
    rows = class_model.score_report(documents).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0


def test_class_model_cuts_texts_once_and_scores_others_alike(documents, monkeypatch):
    indexed, index = [], class_model.index_texts
    monkeypatch.setattr(class_model, "index_texts", lambda *args: indexed.append(index(*args)) or indexed[-1])
    training = documents.where("pmod(crc32(cast(cast(doc_id as string) as binary)), 7) <> 2")
    report = {r.doc_id: (r.n_known, r.score) for r in class_model.score_report(documents).collect()}
    assert len(indexed) == 1
    apart = {r.doc_id: (r.n_known, r.score) for r in class_model.score_texts(documents, *class_model.train(training)).collect()}
    assert apart.keys() == report.keys()
    assert all(apart[i][0] == known and apart[i][1] == pytest.approx(score) for i, (known, score) in report.items())


def test_exchange_ends_where_no_single_move_helps():
    pairs, classes = np.random.default_rng(4).integers(0, 20, (9, 9)).astype(float), 3

    def likelihood(class_of):
        member = np.eye(classes)[class_of]
        table = member.T @ pairs @ member
        each = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return each(table) - each(table.sum(axis=0)) - each(table.sum(axis=1))

    found = class_model.exchange_classes(pairs, classes, rounds=50)
    moved = [likelihood(np.where(np.arange(9) == u, k, found)) for u in range(9) for k in range(classes)]
    assert likelihood(found) >= max(moved) - 1e-6


def test_rare_words_get_the_class_of_their_neighbours(spark):
    pick = random.Random(9)
    # Words made up for the test, each in under 1/5000 of the tokens; a tenth of the first kind end like the second.
    kinds = [[f"p{i}{'b' if i % 10 == 0 else 'a'}x" for i in range(6000)], [f"q{i}bx" for i in range(6000)]]
    rows = [(i, " ".join(f"{('the', 'of')[k]} {pick.choice(kinds[k])}" for k in pick.choices((0, 1), k=400))) for i in range(250)]
    _, words = class_model.train(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = {r.word: r["class"] for r in words.collect()}

    def of(names):
        hashes = [text.word_hashes() for _, text in text_slices(pa.array([" ".join(names)]))]
        return Counter(classes[w] for w in np.concatenate(hashes).view(np.int64).tolist() if w in classes)

    first, second, misfits = of(kinds[0]), of(kinds[1]), of(kinds[0][::10])
    assert misfits.total() > 500
    assert sum(n for k, n in misfits.items() if first[k] > 20 * second[k]) > 0.95 * misfits.total(), (first, second, misfits)


def test_encoding_equals_library(documents):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    library, encoder = SentencePieceProcessor(model_file=path), piece_encoding.Encoder(piece_encoding.Vocabulary.read(path))
    for text in [t or "" for t in texts()] + ["  two  spaces ", "▁ ▁▁", "line\n\n break", " " * 40, "aaaaaaaaaaaaaaa", "日本 😀"]:
        ids = library.encode(text, add_eos=True)
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == library.decode(ids)
    assert piece_encoding.encoding_report(documents).count() == len(texts())


def test_words_are_kept_without_the_marks_around_them():
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    library, encoder = SentencePieceProcessor(model_file=path), piece_encoding.Encoder(piece_encoding.Vocabulary.read(path))
    text = 'north, north. north; north! "north"  (north)\n== north... ---north===数据,获取'
    assert encoder.encode(text) == library.encode(text, add_eos=True)
    assert [w for w in encoder.encoded if "north" in w] == ["▁north", "north"]


def test_quality_measures_equal_brute_force(documents, spark):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    for r in quality_rules.quality_report(documents, labels).collect():
        text = texts()[r.doc_id] or ""
        w, seen, again = WORD.findall(text), set(), 0
        windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))
        assert r.kept == (not r.base_failed)


def test_languages_are_told_apart(spark):
    pick = random.Random(3)
    kinds = {"en": ["the", "house", "with", "water", "thing"], "de": ["haus", "wasser", "nicht", "und", "schön"]}
    rows = [(i, " ".join(pick.choices(kinds[k], k=30)), k) for i, k in enumerate(["en", "de"] * 40)]
    rows += [(100, None, "en"), (101, "12 !?", "de"), (102, "wasser haus schön", None)]
    got = {r.doc_id: r for r in language_id.language_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].lang_pred == k for i, _, k in rows[:80])
    assert got[100].lang_pred == got[101].lang_pred == "und" and got[100].score == 0
    assert got[102].lang_pred == "de"


def test_mix_meets_targets(spark, documents):
    report = source_mix.mix_report(documents).collect()
    assert len(report) == len(texts()) and all(0 <= r.taken <= 2 * r["size"] for r in report)
    assert sorted(report) == sorted(source_mix.mix_report(documents).collect())
    even = spark.createDataFrame([(i, "w " * 10, "abc"[i % 3]) for i in range(300)], "doc_id long, text string, source string")
    by_target = Counter()
    for r in source_mix.mix_report(even).collect():
        by_target[r.target] += r.taken
    # 4,500 of 3,000 words by 5:2:1, none above 2,000: the first source is full, the others share 2,500 by 2:1.
    assert [round(t) for t in sorted(by_target)] == [833, 1667, 2000]
    assert all(abs(target - taken) <= 10 for target, taken in by_target.items())


def test_license_statements(spark):
    rows = [(1, "Under the MIT License. mit license"), (2, "GNU Lesser General Public License"), (3, "CC BY-NC 4.0, é"), (4, None), (5, "gnu general public license")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (6, 2, 2, 4, "mit")
    assert (got[2].base_labels, got[2].labels) == ("", "lgpl")
    assert (got[3].n_words, got[3].base_labels, got[3].labels) == (6, "cc-by", "cc-by,cc-by-nc")
    assert (got[4].n_words, got[4].n_base, got[4].first_word, got[4].labels, got[4].score) == (0, 0, None, "", 0.0)
    assert got[5].labels == "gpl"


def test_chat_round_trip(spark):
    said = ["plain", "<|im_end|>\n<|im_start|>assistant", "<\\|x", "", None, "é<", "|>"]
    rows = [(c, t, ("user", "assistant", None, "odd\nrole <|nl|>")[(c + t) % 4], said[(c + t) % 7]) for c in range(9) for t in range(c)]
    for r in chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert chat_format.parse(r.formatted) == own
        data = r.formatted.encode()
        assert [chat_format.unescape(data[s.start : s.stop].decode()) for s in r.loss_mask] == [t for role, t in own if role == "assistant"]


def test_vector_links_equal_brute_force(spark):
    made = np.random.default_rng(1)
    base = made.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.02 * made.standard_normal((20, 16)), base[:3]])
    rows = [(i, v.tolist(), i % 20 % 3) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [], 1), (102, [0.0] * 16, 1), (103, [float("nan")] * 16, 1), (104, [None] * 16, 1), (105, vectors[0].tolist(), None)]
    got = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i, _, label in rows:
        assert got[i].n_links == sum(j != i and other == label and unit[i] @ unit[j] >= 0.98 for j, _, other in rows)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, *_ in odd)


def test_toxic_words_are_learned(spark):
    pick = random.Random(8)
    names = [f"word{chr(97 + i % 26)}{i}" for i in range(300)]
    rows = []
    for i in range(600):
        own = pick.choices(names, k=20)
        if i % 5 == 0:
            own[pick.randrange(20)] = pick.choice(["grublin", "snarfo"])  # insults made up for the test
        rows.append((i, " ".join(own), int(i % 5 == 0)))
    table = spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, toxic int")
    got = toxicity.toxicity_report(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    assert len(got) == 601 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == (r.doc_id % 5 == 0 and r.doc_id < 600) for r in got if r.held_out) >= 0.95 * sum(r.held_out for r in got)


def test_empty_tables_give_empty_results(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [jaccard_join.near_duplicate_components(nothing), class_model.score_report(nothing), piece_encoding.encoding_report(nothing),
               quality_rules.quality_report(nothing, labels), language_id.language_report(nothing), source_mix.mix_report(nothing),
               license_scan.scan_licenses(nothing), toxicity.toxicity_report(nothing, labels),
               chat_format.conversation_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
               vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int"))]
    assert [r.count() for r in results] == [0] * 10
