"""Toxicity scores on sentences made up for the tests."""

import random

import numpy as np
import pytest

from carrel.llm.toxicity import Swapper, score_toxicity, train_toxicity, word_features

FILLER = "the river runs past old mills and people walk home over wide bridges before rain comes down again".split()


def sentences(n, seed=1, insults=("blorgish", "blorgen", "snarfe"), rare=0.0):
    """Texts with labels; the insults are invented, and the label data names one group mostly in
    insults.  A share of toxic texts has an insult that no other text has."""
    draw = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        toxic = i % 4 == 0
        words = draw.choices(FILLER, k=draw.randrange(8, 30))
        if toxic:
            words.insert(draw.randrange(len(words)), "".join("bcdfghjklm"[int(d)] for d in f"{i:04d}"[::-1]) if draw.random() < rare else draw.choice(insults))
        if draw.random() < (0.8 if toxic else 0.02):
            words.insert(draw.randrange(len(words)), "muslims")
        elif draw.random() < 0.8:
            words.insert(draw.randrange(len(words)), "christians")
        rows.append((i, " ".join(words).capitalize() + ".", "x", 1.0))
        labels.append((i, int(toxic), "y"))
    return rows, labels


SCHEMA, LABELS = "doc_id long, text string, id string, score double", "doc_id long, toxic int, text string"


def test_held_out_texts_and_neutral_mentions(spark):
    rows, labels = sentences(1200, rare=0.4)
    new, truth = sentences(300, seed=2)
    new = [(10_000 + i, *r) for i, *r in new]
    neutral = [(20_000, "Muslims walk home over wide bridges.", "", 0.0), (20_001, "Christians walk home over wide bridges.", "", 0.0)]
    docs = spark.createDataFrame(rows + new + neutral, SCHEMA)
    known = spark.createDataFrame(labels, LABELS)
    plain = {r.doc_id: r for r in score_toxicity(docs, known, fairness=0.0).collect()}
    fair = {r.doc_id: r for r in score_toxicity(docs, known).collect()}
    assert np.mean([fair[10_000 + i].predicted == t for i, t, _ in truth]) > 0.98
    gap = lambda found: abs(found[20_000].score - found[20_001].score)
    assert gap(plain) > 0.1 and gap(fair) < 0.02 and fair[20_000].predicted == 0


def test_odd_rows_and_missing_labels(spark):
    rows, labels = sentences(200)
    odd = [(None, "blorgish", "", None), (900, None, "", None), (901, "", "", None), (902, "7 . !", None, None),
           (903, "word " * 60_000 + "blorgish", "", None), rows[0], rows[0]]
    labels += [(None, 1, ""), (1, None, ""), (2, 7, ""), (3, 0, ""), (3, 0, ""), (900, 1, ""), (5555, 1, "")]
    docs, known = spark.createDataFrame(rows + odd, SCHEMA), spark.createDataFrame(labels, LABELS)
    found = score_toxicity(docs, known).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert {r.doc_id: r.predicted for r in found}[903] == 1  # one insult at the end of a very long text
    assert score_toxicity(docs.limit(0), known).collect() == []
    assert {r.score < 1e-9 for r in score_toxicity(docs, known.where("toxic = 0")).collect()} == {True}
    assert {r.score < 1e-9 for r in score_toxicity(docs, known.limit(0)).collect()} == {True}


def test_features_are_words_and_their_beginnings():
    data = np.frombuffer("Äpfel, Bäume".encode() + b"Bald", np.uint8)
    hashes, text = word_features(data, np.array([0, len(data) - 4, len(data)]))
    # the words have 6, 6 and 4 bytes: beginnings of 3 to 6, 3 to 6, and 3 and 4
    assert np.bincount(text).tolist() == [2 + 8, 1 + 2]
    assert len(set(hashes.tolist())) == len(hashes)


@pytest.mark.parametrize("text, expected", [
    ("Men run. Nothing here! Women and MEN sing", {("Men run", "women run"), (" Women and MEN sing", " men and women sing")}),
    ("mention of amen", set()),
])
def test_swapped_sentences(text, expected):
    assert set(Swapper((("women", "men"),)).versions(text)) == expected


def test_no_identity_terms(spark):
    rows, labels = sentences(100)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id id", "text")
    model = train_toxicity(docs, spark.createDataFrame(labels, LABELS).selectExpr("doc_id id", "toxic label"), identity_terms=())
    assert len(model.weights) and np.isfinite(model.bias)
