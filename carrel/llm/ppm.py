"""Scoring texts with a language model: prediction by partial matching.

A trie of byte contexts, learned from the training texts, predicts each byte of a
text from the bytes before it.  The longest context that the trie knows is asked
first.  If it has not seen the byte, the model pays for an escape (estimated from
how many different bytes the context was followed by) and asks the next shorter
context, from which the bytes that the longer one could have named are excluded.
The score is the sum of the logarithms, which is the text's code length.

The trie keeps every string of the training texts, however rare, so it grows with
them and is never in one place.  It is split by the two bytes before the predicted one: each
part works out the probabilities of all windows (a byte and its context) with that past,
and needs only the counts of single bytes and pairs from elsewhere.  Windows that make up
one part in ``frequent_windows`` of the text travel to the tasks that score it, which
bounds their number; all others are joined.

A word-frequency model with 0.5 added to every count is scored beside it as a
baseline.  Its counts reach the texts in the same two ways.

Null texts are scored as empty ones: only the end of the text.  A row with a null
id is used for training.  Repeated rows are scored, and learned from, each time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.bytesets import LOWER, SpanHasher, text_chunks, word_spans
from carrel.llm.ngrams import END, WindowValues, count_windows, plain_text, window_keys
from carrel.llm.staging import settled, stage
from carrel.sources.tables import load_table

#: Set in the windows of texts that are not learned from, above all signs.
HELD_OUT = 1 << 62
#: Parts of the trie; the windows of one past are never split.
PARTS = 1024


def _place(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _listed(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted keys' values, NaN where the sorted keys lack one."""
    found = np.full(len(wanted), np.nan)
    at, there = _place(keys, wanted)
    found[there] = values[at[there]]
    return found


def _added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(where, weights=counts, minlength=len(distinct))


@dataclass
class ContextTrie:
    """For strings of each length: sorted keys with counts, and their contexts with
    totals, different followers, and the counts that the next shorter context gives to
    the same followers (those to exclude)."""

    longest: int
    keys: list
    counts: list
    contexts: list
    totals: list

    @classmethod
    def fit(cls, by_length: list[tuple[np.ndarray, np.ndarray]]) -> ContextTrie:
        trie = cls(len(by_length), [], [], [], [])
        for size, (keys, counts) in enumerate(by_length, start=1):
            contexts, where = np.unique(keys & ((1 << (8 * (size - 1))) - 1), return_inverse=True)
            add = lambda values: np.bincount(where, weights=values, minlength=len(contexts))
            total, followers = add(counts), add(np.ones(len(keys)))
            excluded = add(trie.counts[-1][_place(trie.keys[-1], keys >> 8)[0]]) if size > 1 and len(keys) else total
            trie.keys.append(keys)
            trie.counts.append(counts.astype(float))
            trie.contexts.append(contexts)
            trie.totals.append(np.stack([total, followers, excluded]))
        return trie

    def log10_probability(self, windows: np.ndarray) -> np.ndarray:
        """Of each window's newest byte, given the ones before it."""
        p, open_ = np.ones(len(windows)), np.ones(len(windows), bool)
        named, named_weight = np.zeros(len(windows)), np.zeros(len(windows))
        for size in range(self.longest, 0, -1):
            key = windows >> (8 * (self.longest - size))
            at, known = _place(self.contexts[size - 1], key & ((1 << (8 * (size - 1))) - 1))
            if not len(self.contexts[size - 1]):
                continue
            total, followers, excluded = self.totals[size - 1][:, at]
            place, seen = _place(self.keys[size - 1], key)
            left = np.maximum(total - named_weight, 0)
            escape = np.maximum(followers - named, 0)
            share = np.where(seen, self.counts[size - 1][place], escape) / np.maximum(left + escape, 1e-300)
            ask = open_ & known & (left + escape > 0)
            p[ask] *= share[ask]
            open_ &= ~(known & seen)
            named, named_weight = np.where(known, followers, 0), np.where(known, excluded, 0)
        p[open_] /= np.maximum(256 - named[open_], 1)
        return np.log10(p)


def held_out_fold(id_column: Column, folds: int = 5, fold: int = 1) -> Column:
    """Whether the checksum of the id as text falls into the held-out fold."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds == fold, F.lit(False))


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, text = word_spans(data, offsets)
    return SpanHasher(data).spans(starts, ends).view(np.int64), text


def window_values(windows: DataFrame, size: int) -> DataFrame:
    """``windows`` (``key``, ``n``, and ``learned``, its count in training texts) with the ``value``
    of each: the log10 probability of its newest byte after the ``size`` - 1 others."""
    past = min(2, size - 1)
    lengths = F.explode(F.sequence(F.lit(1), F.lit(past))).alias("size")
    short = (windows.where("learned > 0").select(lengths, "key", "learned")
             .groupBy("size", F.expr(f"shiftright(key, 8 * ({size} - size))").alias("key")).agg(F.sum("learned").alias("n")).toArrow())
    length, keys, counts = (short[c].to_numpy() for c in ("size", "key", "n"))
    shortest = [_added_up(keys[length == n], counts[length == n]) for n in range(1, past + 1)]

    def evaluate(part: pa.Table) -> pa.Table:
        keys, learned = part["key"].to_numpy(), part["learned"].to_numpy()
        seen = learned > 0
        longer = [_added_up(keys[seen] >> (8 * (size - n)), learned[seen]) for n in range(past + 1, size + 1)]
        value = ContextTrie.fit(shortest + longer).log10_probability(keys)
        return pa.table({"key": part["key"], "n": part["n"], "value": pa.array(value)})

    before = F.shiftright("key", 8 * (size - 1 - past)).bitwiseAND((1 << (8 * past)) - 1)
    return (windows.groupBy(F.pmod(F.xxhash64(before), F.lit(PARTS)).alias("part"))
            .applyInArrow(evaluate, "key bigint, n bigint, value double"))


@settled("text-scores")
def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                context_bytes: int = 5, frequent_windows: int = 1 << 22, frequent_words: int = 1 << 20) -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score all rows.

    Returns the id, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (word-frequency
    model) and ``score`` (this model), both log10 probabilities of the text in lower
    case with single spaces."""
    spark, size = docs.sparkSession, context_bytes + 1
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where(~F.col("held_out")).select("text")

    def windows_of(data, offsets, apart):
        signs, bounds, _ = plain_text(data, offsets)
        apart = np.repeat(apart.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(bounds))
        return window_keys(signs, bounds, size, 8, END) | apart * HELD_OUT

    windows = (count_windows(rows.select("text", "held_out"), windows_of)
               .groupBy(F.col("key").bitwiseAND(HELD_OUT - 1).alias("key"))
               .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("key") < HELD_OUT, F.col("n")).otherwise(0)).alias("learned")))
    windows = stage(window_values(stage(windows, "windows"), size), "values")
    n_bytes = windows.agg(F.sum("n")).first()[0] or 0
    often = windows.where(F.col("n") * frequent_windows >= n_bytes).toArrow().sort_by("key")
    often = often["key"].to_numpy(), often["value"].to_numpy()
    value_of = spark.sparkContext.broadcast(WindowValues(partial(_listed, *often), often[0]))

    words = stage(count_windows(training, lambda data, offsets: _word_keys(data, offsets)[0]), "words")
    ends = training.count()
    totals = words.agg(F.sum("n"), F.count("key")).first()
    train_tokens, distinct = (totals[0] or 0) + ends, totals[1] + (ends > 0)
    known = words.where(F.col("n") * frequent_words >= train_tokens).toArrow().sort_by("key")
    frequent = spark.sparkContext.broadcast((known["key"].to_numpy(), known["n"].to_numpy()))
    below = float(np.log10(train_tokens + 0.5 * (distinct + 1)))

    def score(batches):
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1)):
                n = high - low
                signs, bounds, counts_ = plain_text(data, offsets)
                windows = window_keys(signs, bounds, size, 8, END)
                values = value_of.value(windows)
                seldom = np.isnan(values)
                scores = np.add.reduceat(np.where(seldom, 0.0, values), bounds[:-1])
                asked = np.concatenate([[0], np.cumsum(seldom)])[bounds]
                word, text = _word_keys(data, offsets)
                at, there = _place(frequent.value[0], word)
                c = np.where(there, frequent.value[1][at] if len(frequent.value[1]) else 0, 0)
                add = lambda values, own: np.bincount(text[own], weights=values[own], minlength=n)
                base = add(np.log10(c + 0.5), there) + np.log10(ends + 0.5) - below * (counts_ + 1)
                rare = np.concatenate([[0], np.cumsum(np.bincount(text[~there], minlength=n))])
                part = batch.slice(low, n)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(counts_ + 1, pa.int64()),
                     pa.array(add(np.ones(len(word)), there).astype(np.int64) + (ends > 0)), pa.array(base),
                     pa.array(scores), pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(word[~there])),
                     pa.ListArray.from_arrays(pa.array(asked, pa.int32()), pa.array(windows[seldom]))],
                    ["id", "held_out", "n_tokens", "n_known", "base", "score", "rare", "windows"])

    id_type = rows.schema["id"].dataType.simpleString()
    scored = stage(rows.mapInArrow(
        score, f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, "
               "rare array<bigint>, windows array<bigint>").withColumn("row", F.monotonically_increasing_id()), "scored")
    c = F.coalesce("n", F.lit(0))
    rest = (scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
            .groupBy("row").agg(F.sum(F.log10(c + 0.5)).alias("rare_base"), F.sum((c > 0).cast("long")).alias("rare_known")))
    seldom = (scored.select("row", F.explode("windows").alias("key")).join(windows.select("key", "value"), "key")
              .groupBy("row").agg(F.sum("value").alias("rare_score")))
    return scored.join(rest, "row", "left").join(seldom, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def query_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with models learned from four fifths of them."""
    docs = load_table(spark, folder, "documents")
    return score_texts(docs, held_out_fold(docs["doc_id"]))
