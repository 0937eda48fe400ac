"""Language identification with hashed subword embeddings.

Every run of one to four bytes of the lower-cased text is hashed to a row of an
embedding table; the mean of the rows goes through a linear softmax.  Both are
trained by stochastic gradient descent on at most ``rows_per_language`` labelled
texts of each language, those with the smallest hash of their id.  A fifth of them is
set aside to fit one temperature, so that scores are calibrated probabilities; a
prediction whose score is under ``reject_below`` is marked as not confident.

Because the mean comes before the linear layer, the table and the layer fold into
one table of a score per subword and language, and a text costs a few lookups per
byte.  Whole texts are read, in training and in prediction.

Null texts and texts without a letter get ``und`` with score 0.  If no row can be
learned from, every text gets ``und``.  Repeated rows are predicted each time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrel.llm.bytesets import text_chunks
from carrel.llm.ngrams import END, plain_text, window_keys
from carrel.sources.tables import load_table

UNDETERMINED = "und"
LONGEST = 4
_LETTER = regex.compile(r"\p{L}")


def subword_rows(data: np.ndarray, offsets: np.ndarray, table_bits: int):
    """For each length of subword, the table row of the one ending at every byte of
    the plain text; and the offsets of the texts."""
    signs, bounds, _ = plain_text(data, offsets)
    keys = window_keys(signs, bounds, LONGEST, 8, END).view(np.uint64)
    rows = [((keys >> np.uint64(8 * (LONGEST - size))) * np.uint64(2 * LONGEST + 1) + np.uint64(size))
            * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - table_bits) for size in range(1, LONGEST + 1)]
    return [r.view(np.int64) for r in rows], bounds


@dataclass
class SubwordModel:
    languages: list[str]
    table: np.ndarray  # a row for each subword hash, a column for each language
    bias: np.ndarray
    temperature: float

    @classmethod
    def train(cls, samples: list[tuple[str, np.ndarray, np.ndarray]], table_bits: int,
              dimensions: int = 16, epochs: int = 12, rate: float = 0.5, seed: int = 7) -> SubwordModel:
        """``samples`` hold a language, the table rows of its text and their shares."""
        languages = sorted({s[0] for s in samples})
        random = np.random.default_rng(seed)
        vectors = random.normal(0, 1 / dimensions, (1 << table_bits, dimensions))
        layer, bias = np.zeros((dimensions, len(languages))), np.zeros(len(languages))
        number = {lang: i for i, lang in enumerate(languages)}
        order = random.permutation(len(samples))
        aside, learned = order[::5], [i for i in order if i not in set(order[::5].tolist())] or list(order)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in random.permutation(learned):
                lang, rows, shares = samples[i]
                mean = shares @ vectors[rows]
                error = _softmax(mean @ layer + bias)
                error[number[lang]] -= 1
                back = layer @ error
                layer -= step * np.outer(mean, error)
                bias -= 0.1 * step * error
                # shares are small, so subword vectors take a longer step
                vectors[rows] -= (step * 20) * np.outer(shares, back)
        table = vectors @ layer
        logits = np.array([s[1] @ table[s[0]] for s in [(samples[i][1], samples[i][2]) for i in aside]]) + bias
        truth = np.array([number[samples[i][0]] for i in aside])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        return cls(languages, table.astype(np.float32), bias, min(np.geomspace(0.2, 5, 25), key=loss))

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its probability."""
        rows, bounds = subword_rows(data, offsets, int(np.log2(len(self.table))))
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        for own in rows:
            total += np.add.reduceat(self.table[own], bounds[:-1], axis=0, dtype=np.float64)
        logits = total / (LONGEST * np.diff(bounds))[:, None] + self.bias
        chance = _softmax(logits / self.temperature)
        return chance.argmax(axis=1), chance.max(axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def identify_language(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text",
                      lang_column: str = "lang", rows_per_language: int = 600, table_bits: int = 16,
                      reject_below: float = 0.5) -> DataFrame:
    """Train on rows where ``learn_from`` holds and the language is known; predict all.

    Returns the id, ``lang_pred``, ``score`` and ``confident``."""
    spark = docs.sparkSession
    labelled = docs.where(learn_from & docs[lang_column].isNotNull() & docs[text_column].rlike(r"\p{L}"))
    first = Window.partitionBy("lang").orderBy("place", "id")
    chosen = (labelled.select(docs[lang_column].alias("lang"), docs[id_column].alias("id"),
                              F.xxhash64(docs[id_column]).alias("place"), docs[text_column].alias("text"))
              .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= rows_per_language)
              .select("lang", "text"))

    def subwords(batches):
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1)):
                rows, bounds = subword_rows(data, offsets, table_bits)
                found = []
                for start, end in zip(bounds[:-1], bounds[1:]):
                    distinct, n = np.unique(np.concatenate([r[start:end] for r in rows]), return_counts=True)
                    found.append((distinct, n / n.sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array([f[0] for f in found], pa.list_(pa.int64())),
                     pa.array([f[1] for f in found], pa.list_(pa.float64()))], ["lang", "rows", "shares"])

    samples = chosen.mapInArrow(subwords, "lang string, rows array<bigint>, shares array<double>").toArrow()
    samples = sorted(((lang, np.array(r), np.array(s)) for lang, r, s in zip(
        samples["lang"].to_pylist(), samples["rows"].to_numpy(), samples["shares"].to_numpy())),
        key=lambda s: (s[0], len(s[1]), s[1].tolist()))
    model = spark.sparkContext.broadcast(SubwordModel.train(samples, table_bits) if samples else None)

    def predict(batches):
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1)):
                letters = np.zeros(256, bool)
                letters[65:91] = letters[97:123] = True
                seen = np.concatenate([[0], np.cumsum(letters[data])])[offsets]
                known = seen[1:] > seen[:-1]
                for i in np.flatnonzero(~known):
                    known[i] = bool(_LETTER.search(bytes(data[offsets[i]:offsets[i + 1]]).decode("utf-8", "replace")))
                if model.value is None:
                    known[:] = False
                    names, score = [UNDETERMINED] * (high - low), np.zeros(high - low)
                else:
                    best, score = model.value.predict(data, offsets)
                    names = [model.value.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
                score = np.where(known, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(names, pa.string()), pa.array(score),
                     pa.array(score >= reject_below)], ["id", "lang_pred", "score", "confident"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double, confident boolean")
            .withColumnRenamed("id", id_column))


def query_language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of them."""
    docs = load_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify_language(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident")
