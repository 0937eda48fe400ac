"""Phrase collocations: runs of words that occur together more often than their parts suggest.

Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends; phrases
do not cross pieces.  Everything is counted per language.  Two passes over the texts
find every phrase seen ``min_count`` times or more, whatever the size of the corpus:

1. Summaries of the phrases' hashes mark all that are frequent, and few others.
2. Phrases marked so are counted exactly, by their words.

A phrase is scored at its weakest cut: ``floor(1000 * a * n / (l * r))`` with the counts of
the phrase, of all words, and of the parts on either side.  Phrases that only occur within one
longer phrase are left out.

Null texts are empty and a null language reads as ``und``.  Repeated rows each count.  A
table without frequent phrases gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrel.llm.bytesets import LOWER, SpanHasher, mix, text_chunks
from carrel.llm.marks import mark_frequent
from carrel.llm.staging import stage
from carrel.sources.tables import load_table

GAPS = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(GAPS + BREAKS)] = False
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(BREAKS)] = True
FLUSH = 1_000_000  # phrases a task holds before it sends them


class PhraseWindows:
    """The words of a chunk of texts, lower-cased with one space after each, and the
    hashes of all phrases in it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        data = LOWER[data]
        inside = _IN_WORD[data]
        first = np.zeros(len(data) + 1, bool)  # where a text begins
        first[offsets[:-1]] = True
        first = first[:-1]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | first[1:]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | first[1:]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.piece = np.cumsum(_IS_BREAK[data] | first)[starts]
        self.text = np.searchsorted(offsets, starts, side="right") - 1
        self.salt = languages[self.text]
        self.hasher = SpanHasher.of_values(SpanHasher(data).spans(starts, ends))
        self.ends = np.cumsum(ends - starts + 1) - 1
        self.starts = self.ends - (ends - starts)
        self.data = np.full(int(self.ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
        kept = np.ones(len(self.data), bool)
        kept[self.ends] = False
        self.data[kept] = data[inside]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words that begin a phrase of ``size`` words, and its hashes."""
        at = np.flatnonzero(self.piece[size - 1:] == self.piece[:len(self.piece) - size + 1]) if size <= len(self.piece) else np.zeros(0, np.int64)
        return at, mix(self.hasher.spans(at, at + size) + self.salt[at] + np.uint64(size))

    def texts_of(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words from the given words on."""
        starts, lengths = self.starts[at], self.ends[at + size - 1] - self.starts[at]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        picked = np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(self.data[picked])]).cast(pa.string())


def _language_salts(languages: pa.Array) -> np.ndarray:
    codes = languages.dictionary_encode()
    names = [np.frombuffer(n.encode(), np.uint8) for n in codes.dictionary.to_pylist()]
    salts = np.array([SpanHasher(n).spans(np.array([0]), np.array([len(n)]))[0] for n in names], np.uint64)
    return salts[codes.indices.to_numpy()]


def phrase_counts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", min_count: int = 100,
                  longest: int = 5, map_bits: int = 27) -> DataFrame:
    """Exact counts of all phrases of one to ``longest`` words seen ``min_count`` times or more:
    ``lang``, ``size`` (words), ``phrase``, ``n``.  A row of size 0 counts a language's words."""
    texts = docs.select(F.coalesce(docs[lang_column], F.lit("und")).alias("lang"), docs[text_column].alias("text")).where("text is not null")

    def hashes_of(batch):
        salts = _language_salts(batch.column(0))
        for low, high, data, offsets in text_chunks(batch.column(1)):
            windows = PhraseWindows(data, offsets, salts[low:high])
            yield from (windows.phrases(size)[1] for size in range(1, longest + 1))

    marks = texts.sparkSession.sparkContext.broadcast(mark_frequent(texts, hashes_of, min_count, map_bits))

    def count(batches):
        columns = ["lang", "size", "phrase", "n"]

        def added_up():
            table = pa.Table.from_batches(pending).group_by(columns[:3]).aggregate([("n", "sum")])
            return table.rename_columns(columns).combine_chunks().to_batches()

        pending, held = [], 0
        for batch in batches:
            salts, languages = _language_salts(batch.column(0)), batch.column(0).dictionary_encode()
            codes, names = languages.indices.to_numpy(), languages.dictionary
            for low, high, data, offsets in text_chunks(batch.column(1), limit=1 << 21):
                windows = PhraseWindows(data, offsets, salts[low:high])
                words = np.bincount(codes[low:high][windows.text], minlength=len(names))
                pending.append(pa.RecordBatch.from_arrays([names, pa.array(np.zeros(len(names)), pa.int32()), pa.array([""] * len(names)), pa.array(words)], columns))
                for size in range(1, longest + 1):
                    at, hashes = windows.phrases(size)
                    hit = np.flatnonzero(marks.value.has(hashes))
                    _, first, n = np.unique(hashes[hit], return_index=True, return_counts=True)
                    at = at[hit][first]
                    pending.append(pa.RecordBatch.from_arrays([names.take(pa.array(codes[low:high][windows.text[at]])), pa.array(np.full(len(at), size), pa.int32()),
                                                               windows.texts_of(at, size), pa.array(n)], columns))
                    held += len(at)
                if held > FLUSH:
                    pending = added_up()
                    held = sum(len(p) for p in pending)
                    if held > FLUSH // 2:
                        yield from pending
                        pending, held = [], 0
        if pending:
            yield from added_up()

    # Each task sends most of the frequent phrases once, so there are no more tasks than run at a time.
    few = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    return (few.mapInArrow(count, "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= F.when(F.col("size") == 0, 0).otherwise(min_count)))


def collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", min_count: int = 100,
                 longest: int = 5, top: int = 2000, map_bits: int = 27) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, best first: ``lang``,
    ``rank``, ``phrase``, the counts ``a`` (phrase), ``l``, ``r`` (its parts) and ``n`` (all
    words), and ``score``.  Ties go to the more frequent, then to the smaller phrase."""
    counts = stage(phrase_counts(docs, text_column, lang_column, min_count, longest, map_bits), "phrases")
    phrases = counts.where("size >= 2").select("lang", "size", "phrase", F.col("n").alias("a")).withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    # A phrase occurs at least as often as any that contains it, so one that only occurs within a
    # longer one also has the same count as one that is a single word longer.
    inner = phrases.where("size > 2").select("lang", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"), "a")
    whole = phrases.join(inner.distinct(), ["lang", "phrase", "a"], "left_anti")

    cuts = whole.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    known = counts.where("size >= 1")
    total = counts.where("size = 0").select("lang", F.col("n").cast("decimal(19,0)").alias("n"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(total, "lang")
              .withColumns({"over": F.lit(1000).cast("decimal(4,0)") * exact("a") * F.col("n"), "under": exact("l") * exact("r")})
              .withColumn("score", F.expr("over div under")))
    weakest = F.min(F.struct("score", "k", "l", "r", "n")).alias("cut")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("n").cast("long").alias("n"), "score"))


def query_phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(load_table(spark, folder, "documents"))
