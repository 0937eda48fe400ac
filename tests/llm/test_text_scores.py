"""The byte model of the text scores against a plain one that keeps its contexts in dicts."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carrel.llm.ppm import ContextTrie, score_texts

LEARNED = ["the cat sat on the mat", "The  dog sat\ton the log", "a cat and a dog", "", None, "été à Orléans", "xyzzy xyzzy xyzzy"]
ASKED = ["the dog sat on a cat", "zebra", "", None, "the the the the", "  \n ", "Orléans l'été", "xyzzy"]


def signs(text):
    lowered = re.sub("[A-Z]", lambda capital: capital[0].lower(), text or "")
    return [10] * 5 + list(" ".join(re.findall("[^\x20\x09-\x0D]+", lowered)).encode()) + [10]


def followers_of(texts):
    followers = defaultdict(Counter)
    for text in map(signs, texts):
        for at in range(5, len(text)):
            for past in range(6):
                followers[tuple(text[at - past:at])][text[at]] += 1
    return followers


def plain_score(text, followers):
    text, total = signs(text), 0.0
    for at in range(5, len(text)):
        named = set()
        for past in range(5, -1, -1):
            known = followers.get(tuple(text[at - past:at]), {})
            left = {sign: n for sign, n in known.items() if sign not in named}
            if left:
                whole = sum(left.values()) + len(left)
                total += math.log10(left.get(text[at], len(left)) / whole)
            if text[at] in left:
                break
            named |= set(known)
        else:
            total -= math.log10(256 - len(named))
    return total


@pytest.mark.parametrize("frequent", [1, 1 << 20])
def test_scores_equal_a_plain_model(spark, frequent):
    """Whether windows travel to the tasks or are joined, and however rare they are."""
    rows = list(enumerate(LEARNED + ASKED))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_texts(docs, F.col("doc_id") >= len(LEARNED), frequent_windows=frequent)
    scores = {r["doc_id"]: r["score"] for r in found.collect()}
    followers = followers_of(LEARNED)
    assert scores == pytest.approx({number: plain_score(text, followers) for number, text in rows})


def test_probabilities_after_a_context_add_up_to_one():
    text = np.frombuffer(b"\n\nabracadabra abraham\n", np.uint8).astype(np.int64)
    windows = text[2:] << 16 | text[1:-1] << 8 | text[:-2]
    levels = [np.unique(windows >> 8 * (3 - size), return_counts=True) for size in (1, 2, 3)]
    trie = ContextTrie.fit(levels)
    for past in (b"ab", b"ra", b"zz", b"za"):
        every = np.arange(256) << 16 | past[1] << 8 | past[0]
        assert (10 ** trie.log10_probability(every)).sum() == pytest.approx(1)
