"""The operators against plain versions of the same rules on small made-up rows."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from carrel.llm import tokenizer
from carrel.llm.bytesets import SpanHasher
from carrel.llm.lines import (allowed_edits, close_lines, lines_with_likeness, pair_parity, parity_parts, passage_keys, repeated_lines,
                              within_edits)
from carrel.llm.mixing import mix_sources
from carrel.llm.neighbours import nearest_neighbours
from carrel.llm.ppm import score_texts
from carrel.llm.repeats import repeated_passages
from carrel.llm.sharding import balanced_shards
from carrel.llm.similar import similarity_components
from carrel.llm.tokenizer import WORD_END, MergeAutomaton


class Groups(dict):
    def top(self, x):
        while self.setdefault(x, x) != x:
            x = self[x]
        return x

    def join(self, a, b):
        a, b = self.top(a), self.top(b)
        self[max(a, b)] = min(a, b)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(text, edits, signs, rng):
    text = list(text)
    for _ in range(edits):
        at, kind = rng.randrange(len(text) + 1), rng.randrange(3)
        if kind == 0 or at == len(text):
            text.insert(at, rng.choice(signs))
        elif kind == 1:
            del text[at]
        else:
            text[at] = rng.choice(signs)
    return "".join(text)


def test_merges_follow_their_order():
    rng = random.Random(1)
    vocabulary = {s + end: i for i, (s, end) in enumerate((s, e) for s in "abc" for e in ("", WORD_END))}
    merges = []
    while len(merges) < 25:
        left, right = rng.choice([t for t in vocabulary if not t.endswith(WORD_END)]), rng.choice(list(vocabulary))
        if left + right not in vocabulary and len(left + right) < 12:
            merges.append((left, right))
            vocabulary[left + right] = len(vocabulary)
    automaton = MergeAutomaton(vocabulary, merges, {})
    rank = {m: i for i, m in enumerate(merges)}
    for _ in range(2000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 12)))
        parts = [*word[:-1], word[-1] + WORD_END]
        while pairs := [(rank[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in rank]:
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert automaton.words[word][1].split(" ") == parts


def test_frequent_words_stay_remembered(monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMORY_ENTRIES", 8)
    automaton = MergeAutomaton({s + end: i for i, (s, end) in enumerate((s, e) for s in "ab" for e in ("", WORD_END))}, [], {})
    for n in range(1, 60):
        assert automaton.words["a" * n + "b"][1] == "a " * n + "b" + WORD_END
        assert len(automaton.words) <= 8
    assert {"ab", "aab", "aaab", "aaaab"} <= set(automaton.words)


def test_similar_documents(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)]
    base = [[rng.choice(words) for _ in range(rng.randrange(0, 60))] for _ in range(25)]
    rows = []
    for i in range(260):
        text = list(rng.choice(base))
        for _ in range(rng.randrange(0, 3)):
            if text:
                text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text).upper() if i % 7 == 0 else " ".join(text)))
    found = {r.doc_id: r for r in similarity_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    groups = Groups()
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                groups.join(a, b)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), groups.top(i)) for i, s in sets.items()}


def test_repeated_passages(spark):
    rng, length = random.Random(3), 40
    parts = ["".join(rng.choice("ab") for _ in range(rng.randrange(0, 90))) for _ in range(12)]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(0, 5))) for _ in range(150)]
    texts += [edited(t, 1, "abc", rng) for t in texts[:60]] + ["a" * n for n in (39, 40, 41, 90)] + [None, "é" * 45]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=length, gram=12, blocks=(4, 1))
    data = [(t or "").encode() for t in texts]
    counts = collections.Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    for r in found.collect():
        text = data[r.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(text), sum(gone), hashlib.sha256(kept).hexdigest())
        assert r.n_spans == len(re.findall(b"\1+", bytes(gone))) == len(r.starts)


def test_banded_edit_distance():
    rng = random.Random(4)
    left = ["".join(rng.choice("ab") for _ in range(rng.randrange(0, 12))) for _ in range(800)]
    right = [edited(a, rng.randrange(0, 4), "ab", rng) for a in left]
    for edits in (1, 2, 3):
        got = within_edits([a.encode() for a in left], [b.encode() for b in right], edits)
        assert got.tolist() == [edit_distance(a, b) <= edits for a, b in zip(left, right)]


@pytest.mark.parametrize("edits", [1, 2])
def test_close_lines(spark, edits):
    rng = random.Random(5)
    lines = set()
    for _ in range(5):
        line = "".join(rng.choice("abc") for _ in range(30))
        lines |= {edited(line, rng.randrange(0, 5), "abcd", rng) for _ in range(40)}
    lines = sorted(lines)
    groups = Groups()
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if edit_distance(a, b) <= edits:
                groups.join(i, j)
    found = close_lines(spark.createDataFrame([(t,) for t in lines], "text string"), edits, 10).collect()
    component = {r.node: r.component for r in found}
    hashes = [int(SpanHasher(np.frombuffer(t.encode(), np.uint8)).spans(np.array([0]), np.array([len(t)])).view(np.int64)[0]) for t in lines]
    same = lambda names: {tuple(i for i, n in enumerate(names) if n == name) for name in set(names)}
    assert same([component.get(h, h) for h in hashes]) == same([groups.top(i) for i in range(len(lines))])


def test_longer_lines_may_differ_more(spark):
    rng = random.Random(7)
    words = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    other_word, two_typos, one_more, across, three_typos, far = words(9), words(9), words(9), words(9), words(30), words(9)
    pairs = [
        (other_word, [*other_word[:4], "incomparably", *other_word[5:]]),
        (two_typos, ["x" + two_typos[0][1:], *two_typos[1:8], two_typos[8][:-1] + "x"]),
        (one_more, [*one_more[:8], "added", one_more[8]]),
        (["Page", "12", *across], ["Page", "47", *across]),
        (three_typos, [w[:-1] + "x" if i in (2, 14, 27) else w for i, w in enumerate(three_typos)]),
        (far, ["another", "start", *far[2:]]),
    ]
    rows = [(2 * i + j, " ".join(line)) for i, pair in enumerate(pairs) for j, line in enumerate(pair)]
    found = {r.doc_id: r.removed for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i, removed in sorted(found.items()) if removed] == [1, 3, 5, 7, 9]


def test_edits_that_grow_with_the_length(spark):
    rng = random.Random(8)
    lines = set()
    for size in (36, 41, 78, 82):
        line = "".join(rng.choice("abc") for _ in range(size))
        lines |= {edited(line, rng.randrange(0, 6), "abcd", rng) for _ in range(30)}
    lines, groups = sorted(lines), Groups()
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            shorter = min(len(a), len(b))
            if edit_distance(a, b) <= 1 + (shorter >= 40) + (shorter >= 80):
                groups.join(i, j)
    found = close_lines(spark.createDataFrame([(t,) for t in lines], "text string"), 1, 10, grow_from=40).collect()
    component = {r.node: r.component for r in found}
    hashes = [int(SpanHasher(np.frombuffer(t.encode(), np.uint8)).spans(np.array([0]), np.array([len(t)])).view(np.int64)[0]) for t in lines]
    same = lambda names: {tuple(i for i, n in enumerate(names) if n == name) for name in set(names)}
    assert same([component.get(h, h) for h in hashes]) == same([groups.top(i) for i in range(len(lines))])


def test_first_line_stays_and_copied_documents_may_keep_theirs(spark):
    banner = "Subscribe to our newsletter for more"
    rows = [(1, f"first text\n{banner}\nits end"), (2, f"second text\n{banner}!\nother end"), (3, "copied head\ncopied tail"), (4, "copied head\ncopied tail")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = lambda **options: {r.doc_id: r.removed for r in repeated_lines(docs, **options).collect()}
    assert removed() == {1: [], 2: [1], 3: [], 4: [0, 1]}
    assert removed(spread=0.5) == {1: [], 2: [1], 3: [], 4: []}


def test_recurring_blocks_go_from_copied_documents_too(spark):
    block = "Follow us everywhere\nAll rights reserved"
    rows = [(i, f"head {i}\n{block}\ntail {i}") for i in range(4)]
    rows += [(i, f"copied head\ncopied body\n{block}\ncopied tail") for i in (4, 5, 6)]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), spread=0.5).collect()
    assert {r.doc_id: r.removed for r in found} == {0: [], 1: [1, 2], 2: [1, 2], 3: [1, 2], 4: [2, 3], 5: [2, 3], 6: [2, 3]}


def test_recurring_lines_between_blank_ones(spark):
    rows = [(i, f"head {i}\n\nFollow us everywhere\n\ntail {i}") for i in range(4)]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), spread=0.5).collect()
    assert {r.doc_id: r.removed for r in found} == {0: [], 1: [2], 2: [2], 3: [2]}


def test_nearest_vectors_of_a_small_table(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.normal(size=8).tolist() for _ in range(300)]
    vectors[7] = vectors[50]
    rows = [*enumerate(vectors), (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    got = collections.defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    for query in range(0, 300, 50):
        near = unit @ unit[query]
        assert got[query] == sorted((i for i in range(300) if i != query), key=lambda i: (-round(near[i], 12), i))[:5]
    assert set(got) == set(range(0, 300, 50))


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i % 90 if i < 180 else i}") for i in range(803)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    slots, where = collections.defaultdict(list), collections.defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        where[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [100] * 5 + [101] * 3
    assert all(len(s) == 1 for s in where.values())


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 37), ["a", "b", "c", None][i % 4]) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    ids, mix = mix_sources(docs, block_words=64)
    taken = {r.row: r.n for r in mix.groupBy("row").agg(F.sum("n_words").alias("n")).collect()}
    target, reached, total = {}, collections.Counter(), 0
    for r in ids.collect():
        target[r.source] = (r.target, r.source_size)
        reached[r.source] += taken.get(r.row, 0)
        total += r.size
        assert taken.get(r.row, 0) <= 2 * r.size
    assert math.isclose(sum(t for t, _ in target.values()), 1.5 * total)
    assert all(abs(reached[s] - t) <= 1 and t <= 2 * size for s, (t, size) in target.items())
    assert mix.select("slot", "row", "turn", "first_word").distinct().count() == mix.count()


def test_word_frequency_baseline(spark):
    rows = [(0, "The cat sat"), (1, "the dog"), (2, None), (3, "a cat  ran\naway")]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 3).collect()
    counts = collections.Counter("the cat sat the dog".split() + ["</end>"] * 3)
    n, distinct = sum(counts.values()), len(counts)
    for r in found:
        tokens = (rows[r.doc_id][1] or "").lower().split() + ["</end>"]
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (distinct + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert math.isclose(r.base_score, base) and r.score < 0

def test_close_lines_share_a_part_of_their_bitmaps():
    draw = np.random.default_rng(3)
    for edits in (2, 3, 5):
        lines = []
        for _ in range(50):
            line = draw.integers(97, 101, 70).tolist()
            other = list(line)
            for _ in range(edits):
                at, kind = draw.integers(len(other)), int(draw.integers(3))
                # kind 0 inserts, 1 replaces and 2 removes a byte
                other[at:at + (kind > 0)] = draw.integers(97, 101, int(kind < 2)).tolist()
            lines += [bytes(line), bytes(other)]
        flags = pair_parity(np.frombuffer(b"".join(lines), np.uint8), np.cumsum([0, *map(len, lines)]))
        assert ((flags[::2] != flags[1::2]).sum(axis=1) <= 4 * edits).all()
        parts = parity_parts(flags, edits)
        assert (parts[::2] == parts[1::2]).any(axis=1).all()


def test_close_long_lines_share_a_passage():
    rng, signs = random.Random(11), "abcdefgh "
    for size in (90, 119, 121, 170, 239, 243, 480, 700, 960, 1500):
        for _ in range(30):
            line = "".join(rng.choice(signs) for _ in range(size))
            edits = int(allowed_edits(np.array([size]), 1, 60)[0])
            pair = sorted([line, edited(line, edits, signs, rng)], key=len)
            if edits > allowed_edits(np.array([len(pair[0])]), 1, 60)[0]:
                continue
            offsets = np.cumsum([0, *map(len, pair)])
            found = [set(), set()]
            for own, keys in passage_keys(SpanHasher(np.frombuffer("".join(pair).encode(), np.uint8)), offsets, 1, 30, 60):
                for nth, key in zip(own.tolist(), keys.tolist()):
                    found[nth].add(key)
            assert found[0] & found[1]


def test_lines_unlike_all_others_are_sorted_out(spark):
    rng = random.Random(12)
    words = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    alone, typo, other_word = [words(40) for _ in range(200)], words(40), words(40)
    pairs = [typo, [*typo[:39], typo[39][:-1] + "x"], other_word, [*other_word[:20], "x" * 30, *other_word[21:]]]
    texts = spark.createDataFrame([(" ".join(line),) for line in alone + pairs], "text string")
    found = {r.body.decode() for r in lines_with_likeness(texts, 1, 30, 60, 8).collect()}
    assert found == {" ".join(line) for line in pairs}
