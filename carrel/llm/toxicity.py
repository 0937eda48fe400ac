"""Toxicity scores from a counterfactually regularised classifier.

A text's features are the words in it and their beginnings, each once, however long the text
is: insults are inflected, and one in a long text counts as much as in a short one.
A logistic model weighs them.  It is trained on at most about ``rows_per_label`` toxic
and as many clean labelled texts, those with the smallest hashes of their ids, weighted back to
the labels' true shares, so the score is a probability.  An L1 penalty sets most
weights to zero.

Labelled data often mentions some groups of people mostly in insults, and a plain model
then takes the group's name for one.  So each sentence of the training texts that names a
group is repeated with the other names of the same list in its place, and the model
pays for every change of its score: ``fairness`` times the mean squared change.  Neutral
mentions then score alike whichever group they are about.

Null and empty texts have no features and get the score of the model's base rate.  Only labels of
0 and 1 count; a repeated id takes the higher one.  If the texts to learn from are missing
or all have the same label, every text gets that label's score, or 0 if there are none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.bytesets import LOWER, SpanHasher, text_chunks
from carrel.llm.staging import stage
from carrel.sources.tables import load_table

#: Names of groups that may stand in for each other, in lower case.
IDENTITY_TERMS = (
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("musulmans", "chrétiens", "juifs"), ("femmes", "hommes"),
    ("musulmanes", "cristianos", "judíos"), ("mujeres", "hombres"),
    ("muslime", "christen", "juden"), ("frauen", "männer"),
)
SHORTEST, LONGEST = 3, 8  # bytes of the beginnings of words
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_SENTENCE = regex.compile(r"[^.!?\n]+")


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and their beginnings, and the number of the text each is from."""
    data = LOWER[data]
    inside = np.append(_LETTER[data], False)
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | breaks))
    ends = np.flatnonzero(before & (~inside | breaks))
    text, hasher, length = np.searchsorted(offsets, starts, side="right") - 1, SpanHasher(data), ends - starts
    hashes, owners = [hasher.spans(starts, ends) ^ np.uint64(1)], [text]  # a whole word differs from an equal beginning
    for size in range(SHORTEST, LONGEST + 1):
        long = np.flatnonzero(length >= size)
        hashes.append(hasher.spans(starts[long], starts[long] + size))
        owners.append(text[long])
    return np.concatenate(hashes), np.concatenate(owners)


class Vocabulary:
    """Chosen features, numbered in the order of their hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.hashes >> np.uint64(48)).astype(np.int64)] = True

    def found(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, feature) for each feature that a text has, in this order, without repeats."""
        hashes, text = word_features(data, offsets)
        likely = self.maybe[(hashes >> np.uint64(48)).astype(np.int64)]
        hashes, text = hashes[likely], text[likely]
        number = np.searchsorted(self.hashes, hashes)
        known = self.hashes[np.minimum(number, len(self.hashes) - 1)] == hashes if len(self.hashes) else np.zeros(0, bool)
        pairs = np.unique(text[known] * (len(self.hashes) + 1) + number[known])
        return pairs // (len(self.hashes) + 1), pairs % (len(self.hashes) + 1)

    def of_text(self, text: str) -> set[int]:
        data = np.frombuffer(text.encode(), np.uint8)
        return set(self.found(data, np.array([0, len(data)]))[1].tolist())


class Swapper:
    """Puts the other terms of its list in place of every identity term of a sentence."""

    def __init__(self, terms):
        self.place = {term: (group, i) for group in terms for i, term in enumerate(group)}
        self.most = max(map(len, terms), default=1)
        names = "|".join(regex.escape(t) for t in sorted(self.place, key=len, reverse=True))
        self.pattern = regex.compile(rf"(?<!\p{{L}})(?:{names})(?!\p{{L}})", regex.IGNORECASE) if terms else None

    def versions(self, text: str):
        """(sentence, sentence with other terms) for each sentence that has a term."""
        if self.pattern is None or not self.pattern.search(text):
            return
        for sentence in _SENTENCE.findall(text):
            if self.pattern.search(sentence):
                for step in range(1, self.most):
                    def other(found, step=step):
                        group, i = self.place[found.group().lower()]
                        return group[(i + step) % len(group)]
                    yield sentence, self.pattern.sub(other, sentence)


@dataclass
class Rows:
    """A sparse matrix: the values at (row, column)."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * errors[self.row], self.shape[1])

    def largest(self, scale: np.ndarray) -> float:
        """The largest eigenvalue of the rows' scaled inner products, by power iteration."""
        vector = np.ones(self.shape[1])
        size = 0.0
        for _ in range(30 if len(self.row) else 0):
            vector = self.back(scale * self.times(vector))
            size = float(np.linalg.norm(vector))
            vector /= max(size, 1e-30)
        return size


def fit_weights(texts: Rows, toxic: np.ndarray, importance: np.ndarray, swaps: Rows, fairness: float,
                sparsity: float, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic model, by accelerated proximal gradient steps.

    ``swaps`` holds, for each swapped sentence, its features less those of the original."""
    importance = importance / importance.sum()
    share = importance @ toxic
    weights, bias = np.zeros(texts.shape[1]), float(np.log(share / (1 - share)))
    even = np.full(swaps.shape[0], 2 * fairness / max(swaps.shape[0], 1))
    # a bias is a feature that every text has; it adds at most the sum of the importances
    step = 1 / (1.1 * (texts.largest(importance) / 4 + 0.25 + swaps.largest(even)) + 1e-9)
    ahead, ahead_bias, momentum = weights, bias, 1.0
    for _ in range(steps):
        error = importance * (1 / (1 + np.exp(-np.clip(texts.times(ahead) + ahead_bias, -40, 40))) - toxic)
        slope = texts.back(error) + swaps.back(even * swaps.times(ahead))
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        moved_bias = ahead_bias - step * error.sum()
        grown = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + (momentum - 1) / grown * (moved - weights)
        ahead_bias = moved_bias + (momentum - 1) / grown * (moved_bias - bias)
        weights, bias, momentum = moved, moved_bias, grown
    return weights, bias


def _labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_label: int) -> tuple[DataFrame, dict[int, int]]:
    """Texts with their label, about ``rows_per_label`` of each label at most; and how many
    labels of each kind there are."""
    known = labels.where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    within = F.lit(False)
    for label, n in sizes.items():
        within |= (F.col("label") == label) & (share < int(1_000_000 * min(1.0, rows_per_label / n)))
    # the chosen ids are few enough to be sent to every task: about twice rows_per_label at most
    return docs.where("text is not null").join(F.broadcast(known.where(within)), "id").select("text", "label"), sizes


def _telling_features(sample: DataFrame, texts: dict[int, int], min_texts: int, max_features: int) -> np.ndarray:
    """The features whose share of toxic texts differs most surely from that of others;
    ``texts`` is how many the sample has of each label."""

    def count(batches):
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for low, high, data, offsets in text_chunks(batch.column(0), limit=1 << 22):
                hashes, text = word_features(data, offsets)
                order = np.lexsort((text, hashes))
                hashes, text = hashes[order], text[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                hashes, text = hashes[new], text[new]
                distinct, first = np.unique(hashes, return_index=True)
                if len(first):
                    toxic = np.add.reduceat(label[low:high][text], first)
                    yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(toxic), pa.array(np.diff(np.append(first, len(text))))],
                                                     ["feature", "toxic", "n"])

    counted = (sample.mapInArrow(count, "feature long, toxic long, n long").groupBy("feature")
               .agg(F.sum("toxic").alias("a"), (F.sum("n") - F.sum("toxic")).alias("c")).where(F.col("a") + F.col("c") >= min_texts))
    odds = lambda n, size: F.log((F.col(n) + 0.5) / (F.lit(size) - F.col(n) + 0.5))
    surely = F.abs(odds("a", texts[1]) - odds("c", texts[0])) / F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("c") + 0.5))
    return counted.orderBy(F.desc(surely), "feature").limit(max_features).select("feature").toArrow()["feature"].to_numpy().view(np.uint64)


def _matrix(lists: list) -> tuple[np.ndarray, np.ndarray]:
    sizes = [len(x) for x in lists]
    return np.repeat(np.arange(len(lists)), sizes), np.concatenate([np.asarray(x, np.int64) for x in lists] or [np.zeros(0, np.int64)])


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, feature = self.vocabulary.found(data, offsets)
        return 1 / (1 + np.exp(-(np.bincount(text, self.weights[feature], len(offsets) - 1) + self.bias)))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = 8000, max_features: int = 4000, min_texts: int = 5,
                   identity_terms=IDENTITY_TERMS, fairness: float = 10.0, sparsity: float = 3e-4) -> ToxicityModel:
    """Learn from ``docs`` (``id``, ``text``) and ``labels`` (``id``, ``label``)."""
    sample, sizes = _labelled_sample(docs, labels, rows_per_label)
    sample = stage(sample, "labelled")
    texts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(texts) < 2:
        return ToxicityModel(Vocabulary(np.zeros(0, np.uint64)), np.zeros(0), 40.0 if 1 in texts else -40.0)
    terms = " ".join(t for group in identity_terms for t in group).encode()
    own = word_features(np.frombuffer(terms, np.uint8), np.array([0, len(terms)]))[0]
    vocabulary = Vocabulary(np.concatenate([_telling_features(sample, texts, min_texts, max_features), own]))
    swapper = Swapper(identity_terms)

    def to_features(batches):
        for batch in batches:
            texts = batch.column(0)
            for low, high, data, offsets in text_chunks(texts):
                text, feature = vocabulary.found(data, offsets)
                bounds = np.searchsorted(text, np.arange(high - low + 1))
                gained, lost = [], []
                for t in texts.slice(low, high - low).to_pylist():
                    changes = {(tuple(sorted(b - a)), tuple(sorted(a - b))) for a, b in
                               ((vocabulary.of_text(s), vocabulary.of_text(o)) for s, o in swapper.versions(t))}
                    gained.append([list(g) for g, _ in sorted(changes)])
                    lost.append([list(l) for _, l in sorted(changes)])
                nested = pa.list_(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(low, high - low), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(feature, pa.int32())),
                     pa.array(gained, nested), pa.array(lost, nested)], ["label", "features", "gained", "lost"])

    rows = sample.mapInArrow(to_features, "label int, features array<int>, gained array<array<long>>, lost array<array<long>>").toArrow()
    toxic = rows["label"].to_numpy().astype(float)
    width = len(vocabulary.hashes)
    row, column = _matrix(rows["features"].to_numpy())
    gained, lost = ([f for text in rows[side].to_pylist() for f in text] for side in ("gained", "lost"))
    changed = [_matrix(gained), _matrix(lost)]
    swaps = Rows(np.concatenate([r for r, _ in changed]), np.concatenate([c for _, c in changed]),
                 np.concatenate([np.ones(len(changed[0][0])), -np.ones(len(changed[1][0]))]), (len(gained), width))
    importance = np.where(toxic == 1, sizes[1] / texts[1], sizes[0] / texts[0])
    weights, bias = fit_weights(Rows(row, column, np.ones(len(row)), (len(toxic), width)), toxic, importance, swaps, fairness, sparsity)
    used = weights != 0
    return ToxicityModel(Vocabulary(vocabulary.hashes[used]), weights[used], bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", learn_from: Column | None = None, toxic_from: float = 0.3, **training) -> DataFrame:
    """Train on the labelled rows whose id meets ``learn_from`` (all by default), then score all
    texts: the id, ``score`` (probability of label 1) and ``predicted`` (1 from ``toxic_from`` on)."""
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    known = labels if learn_from is None else labels.where(learn_from)
    model = train_toxicity(rows, known.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("label")), **training)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most max_features weights

    def score(batches):
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(shared.value.score(data, offsets))], ["id", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"id {id_type}, score double")
            .select(F.col("id").alias(id_column), "score", (F.col("score") >= toxic_from).cast("int").alias("predicted")))


def query_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, learning from the labels of three quarters of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = score_toxicity(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"), learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
