"""Phrase collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from carrel.llm.collocations import collocations, phrase_counts
from carrel.llm.marks import add_counters, lower_counters

SCHEMA = "doc_id long, text string, lang string, phrase string, n int, size int"


def plain_collocations(rows, min_count, longest, top):
    counts, words = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            tokens = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(tokens)
            for size in range(1, longest + 1):
                found.update(tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in frequent.items():
            if not any(len(q) > len(p) and b >= a and inside(p, q) for q, b in frequent.items()):
                score, k = min((1000 * a * words[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], start=1)]
    return sorted(result)


@pytest.mark.parametrize("min_count, top", [(5, 2000), (12, 7)])
def test_equals_counting_all_phrases(spark, min_count, top):
    draw = random.Random(min_count)
    vocabulary = ["the", "New", "york", "été", "漢字", "a", "a", "of", "is\x00", " x"] + [f"w{i}" for i in range(40)]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ! ", "\r\n"]
    text = lambda n: "".join(draw.choice(vocabulary[:draw.choice([6, 50])]) + draw.choice(gaps) for _ in range(n))
    rows = [(text(draw.randrange(120)), draw.choice(["en", "en", "fr", None])) for _ in range(120)]
    rows += [(None, "en"), ("", "de"), (" ,. ", None), ("a " * 3000, "en"), ("one two three four five six. " * 30, "fr")]
    table = spark.createDataFrame([(i, *r, "x", 1, 2) for i, r in enumerate(rows)], SCHEMA).repartition(6)
    found = collocations(table, min_count=min_count, top=top, map_bits=12)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, min_count, 5, top)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, None, "", 0, 0), (2, "", "en", "", 0, 0), (3, "a b c", "en", "", 0, 0)], SCHEMA)).collect() == []


def test_phrases_are_added_up_in_few_tasks(spark):
    tasks = spark.sparkContext.defaultParallelism
    rows = spark.range(10 * tasks, numPartitions=10 * tasks).selectExpr("'one two' AS text", "'en' AS lang")
    sent = rows.rdd.getNumPartitions(), phrase_counts(rows, min_count=5, map_bits=12)
    assert sent[0] == 10 * tasks and f"Coalesce {tasks}" in sent[1]._jdf.queryExecution().executedPlan().toString()
    assert {(r.phrase, r.n) for r in sent[1].collect()} == {("", 20 * tasks), ("one", 10 * tasks), ("two", 10 * tasks), ("one two", 10 * tasks)}


def test_counters_keep_every_frequent_key():
    random_ = np.random.default_rng(3)
    stream = np.concatenate([random_.integers(0, 5000, 20_000), np.repeat(np.arange(40), 110)]).astype(np.uint64)
    random_.shuffle(stream)
    truth = np.bincount(stream.astype(np.int64))
    keys, counts, lost = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for part in np.array_split(stream, 30):
        keys, counts = add_counters(keys, counts, *np.unique(part, return_counts=True))
        keys, counts, taken = lower_counters(keys, counts, len(stream) // 100 + 1, 99 - lost)
        lost += taken
        assert len(keys) <= len(stream) // 100 + 1
    assert 0 < lost < 100
    kept = keys[counts + lost >= 100]
    assert set(np.flatnonzero(truth >= 100)) <= set(kept.astype(int))
