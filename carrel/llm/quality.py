"""Quality rules: text statistics and an n-gram model's perplexity per language.

The models are modified Kneser-Ney models over the bytes of the lower-case text, one for each
language.  Their windows grow with the corpus, so they stay in Spark: the windows are split by
language and the two bytes before the newest one, and each part works out its own
probabilities; from elsewhere it needs only the counts of pairs and how many windows of each
length are rare.  The most frequent windows travel to the tasks that read the texts, all
others are joined.

Junk in the corpus would teach the models that junk is usual.  So a coarse model of each language,
over 32 classes of characters, reads all texts first, and the models learn from those whose
perplexity under it lies near the median of their language.  The coarse model has no other part in the
verdict.  It has at most 32**n windows for an order of n however large the corpus is (a
million for the default of 4); that bound is why it may be broadcast.

A text is rejected when it is too short, repeats itself too much, or when its
perplexity lies outside the band of its language: far above lies text that is no
prose (random signs, markup, another language), far below lies text made of very
few patterns.  The band is the median plus and minus ``width`` times the distance
between the quartiles, both of log perplexity over all the language's texts of
``min_words`` words or more.

Null and empty texts have no words and are rejected as too short.  A null language
is a language of its own.  Rows that repeat count repeatedly.  An empty table
gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.bytesets import IN_WORD, SpanHasher, mix, text_chunks, word_spans
from carrel.llm.ngrams import END, WindowValues, count_windows, plain_text, score_windows, window_keys
from carrel.llm.staging import stage
from carrel.sources.tables import load_table

CLASS_BITS = 5
BYTE_BITS = 8
#: Set in the windows of texts that are not learned from, above languages and signs.
NOT_LEARNED = 1 << 62
#: Parts of each language's windows; those with one past of two bytes are never split.
PARTS = 128
SYMBOLS = b"#*$%&|<>"


def _classes() -> np.ndarray:
    """The class of every byte: 0 for other signs, 1-26 letters, 27 space or end,
    28 digits, 29 first bytes of longer characters, 30 and 31 their other bytes."""
    table = np.zeros(256, np.uint8)
    table[97:123] = np.arange(1, 27)
    table[[32, END]] = 27
    table[48:58] = 28
    table[192:] = 29
    table[128:192] = 30 + np.arange(64) % 2
    return table


CLASS_OF = _classes()


@dataclass
class KneserNey:
    """Sorted window keys with their discounted shares, and sorted pasts with the
    weight that falls to the shorter past, for every order from 1 up."""

    bits: int
    keys: list
    shares: list
    pasts: list
    weights: list

    @classmethod
    def fit(cls, levels: list[tuple[np.ndarray, np.ndarray]], bits: int, discounts: dict[int, np.ndarray] | None = None) -> KneserNey:
        """From the sorted windows of each size with their counts.  ``discounts`` has those of the
        sizes whose windows are not all here."""
        model = cls(bits, [], [], [], [])
        for size, (windows, n) in enumerate(levels, start=1):
            taken = (discounts or {}).get(size)
            discount = (_discounts(_rare_counts(n)) if taken is None else taken)[np.minimum(n, 3).astype(int)]
            pasts, where = np.unique(windows & ((1 << (bits * (size - 1))) - 1), return_inverse=True)
            total = np.bincount(where, weights=n, minlength=len(pasts))
            model.keys.append(windows)
            model.shares.append((n - discount) / total[where])
            model.pasts.append(pasts)
            model.weights.append(np.bincount(where, weights=discount, minlength=len(pasts)) / total)
        return model

    def log_probability(self, windows: np.ndarray) -> np.ndarray:
        """Natural log of each window's newest class given the ones before."""
        p, order = np.full(len(windows), 1.0 / (1 << self.bits)), len(self.keys)
        for size in range(1, order + 1):
            key = windows >> (self.bits * (order - size))
            weight = _find(self.pasts[size - 1], self.weights[size - 1], key & ((1 << (self.bits * (size - 1))) - 1), 1.0)
            p = weight * p + _find(self.keys[size - 1], self.shares[size - 1], key, 0.0)
        return np.log(p)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _levels(keys: np.ndarray, counts: np.ndarray, sizes: int, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted windows with their counts, after those of the ``sizes`` - 1 next shorter sizes,
    where a window counts once for each sign seen before it."""
    levels = [(keys, counts.astype(float))]
    for _ in range(sizes - 1):
        distinct, different = np.unique(levels[0][0] >> bits, return_counts=True)
        levels.insert(0, (distinct, different.astype(float)))
    return levels


def _rare_counts(n: np.ndarray) -> list[float]:
    """How many windows were seen once, twice, three and four times."""
    return [float((n == i).sum()) for i in range(1, 5)]


def _discounts(rare: list[float]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many windows
    were seen once to four times; half a count where there are too few to tell."""
    seen = [0.0, *rare]
    if min(seen[1:]) == 0:
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = seen[1] / (seen[1] + 2 * seen[2])
    found = [i - (i + 1) * y * seen[i + 1] / seen[i] for i in (1, 2, 3)]
    return np.array([0.0, *[min(max(d, 0.05), i - 0.05) for i, d in enumerate(found, start=1)]])


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For every item, how many equal ones its text has before it in sorted order,
    and whether there is another: returned as (is a later copy, has a copy)."""
    order = np.lexsort((hashes, owner))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    later, twin = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order], twin[order] = same[:-1], same[:-1] | same[1:]
    return later, twin


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines (with a word
    and equal to an earlier line), and words inside three-word runs that the text
    has at least twice."""
    n = len(offsets) - 1
    starts, ends, text = word_spans(data, offsets)
    hasher = SpanHasher(data)
    per_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    words = hasher.spans(starts, ends)
    in_run = np.zeros(len(words), bool)
    if len(words) > 2:
        whole = text[2:] == text[:-2]
        runs = mix(mix(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(5) + words[2:])[whole]
        twice = np.flatnonzero(whole)[_repeats(text[:-2][whole], runs)[1]]
        for step in range(3):
            in_run[twice + step] = True
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)]
    line_ends = np.minimum(next_break, offsets[line_text + 1])
    filled = np.concatenate([[0], np.cumsum(IN_WORD[data])])
    line = filled[line_ends] > filled[line_starts]
    later = _repeats(line_text[line], hasher.spans(line_starts[line], line_ends[line]))[0]
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": per_text(IN_WORD[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(symbol[data]),
        "n_dup_lines": np.bincount(line_text[line][later], minlength=n),
        "n_repeat_words": np.bincount(text[in_run], minlength=n),
    }


class CoarseModels:
    """A model of each language over windows of character classes, and the windows' log probabilities.

    A window's key holds the number of its language above its characters."""

    def __init__(self, languages: list, order: int):
        self.languages, self.order, self.bits = {lang: i for i, lang in enumerate(languages)}, order, CLASS_BITS * order
        self.models, self.values = [], None

    def fit(self, counted: pa.Table) -> CoarseModels:
        """The models of windows ``key`` seen ``n`` times."""
        keys, counts = counted["key"].to_numpy(), counted["n"].to_numpy()
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        bounds = np.searchsorted(keys, np.arange(len(self.languages) + 1) << self.bits)
        low = (1 << self.bits) - 1
        fitted = CoarseModels(list(self.languages), self.order)
        fitted.models = [KneserNey.fit(_levels(keys[a:b] & low, counts[a:b], self.order, CLASS_BITS), CLASS_BITS) for a, b in zip(bounds[:-1], bounds[1:])]
        fitted.values = WindowValues(fitted.log_probability, keys, table_bits=20)
        return fitted

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        values = np.zeros(len(keys))
        for lang in np.unique(keys >> self.bits):
            own = keys >> self.bits == lang
            values[own] = self.models[lang].log_probability(keys[own] & ((1 << self.bits) - 1))
        return values

    def windows(self, data: np.ndarray, offsets: np.ndarray, languages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The windows of a chunk of texts, and the bounds of each text's."""
        signs, bounds, _ = plain_text(data, offsets)
        keys = window_keys(CLASS_OF[signs], bounds, self.order, CLASS_BITS, 27)
        return keys | np.repeat(self.numbers(languages) << self.bits, np.diff(bounds)), bounds

    def byte_windows(self, data: np.ndarray, offsets: np.ndarray, languages: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """The same over the bytes themselves."""
        signs, bounds, _ = plain_text(data, offsets)
        keys = window_keys(signs, bounds, order, BYTE_BITS, END)
        return keys | np.repeat(self.numbers(languages) << (BYTE_BITS * order), np.diff(bounds)), bounds

    def numbers(self, languages: pa.Array) -> np.ndarray:
        return np.array([self.languages[name] for name in languages.to_pylist()], np.int64)

    def log_perplexity(self, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return -score_windows(keys, bounds, self.values) / np.diff(bounds)


def window_values(windows: DataFrame, order: int) -> DataFrame:
    """``windows`` of ``order`` bytes, 3 or more (``key``, with the number of the language above the
    bytes, ``n``, and ``learned``, its count in the texts learned from) with the ``value`` of
    each: the natural log of its newest byte's probability after the others."""
    language = lambda size: F.shiftright("key", BYTE_BITS * size)
    level, discounts = windows.where("learned > 0").select("key", F.col("learned").alias("n")), {}
    for size in range(order, 2, -1):
        rare = level.groupBy(language(size).alias("lang")).agg(*[F.sum((F.col("n") == i).cast("double")) for i in range(1, 5)])
        for lang, *counts in rare.collect():
            discounts.setdefault(lang, {})[size] = _discounts(counts)
        level = level.groupBy(F.shiftright("key", BYTE_BITS).alias("key")).agg(F.count("*").alias("n"))
    pairs = level.toArrow().sort_by("key")  # at most 65,536 for a language
    keys, counts = pairs["key"].to_numpy(), pairs["n"].to_numpy()

    def evaluate(part: pa.Table) -> pa.Table:
        windows, learned = part["key"].to_numpy(), part["learned"].to_numpy()
        lang, low = int(windows[0]) >> (BYTE_BITS * order), (1 << (BYTE_BITS * order)) - 1
        first, last = np.searchsorted(keys, [lang << (2 * BYTE_BITS), (lang + 1) << (2 * BYTE_BITS)])
        short = _levels(keys[first:last] & 0xFFFF, counts[first:last], 2, BYTE_BITS)
        in_order = np.argsort(windows)
        seen = in_order[learned[in_order] > 0]
        model = KneserNey.fit(short + _levels(windows[seen] & low, learned[seen], order - 2, BYTE_BITS), BYTE_BITS, discounts.get(lang))
        return pa.table({"key": part["key"], "n": part["n"], "value": pa.array(model.log_probability(windows & low))})

    past = F.shiftright("key", BYTE_BITS * (order - 3)).bitwiseAND(0xFFFF)
    return (windows.groupBy(language(order).alias("lang"), F.pmod(F.xxhash64(past), F.lit(PARTS)).alias("part"))
            .applyInArrow(evaluate, "key bigint, n bigint, value double"))


def _bands(measured: DataFrame, min_words: int, width: float) -> DataFrame:
    """For each language ``width`` times the distance between its quartiles around the median."""
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    reach = width * (F.col("q")[2] - F.col("q")[0])
    return (measured.where(F.col("n_words") >= min_words).groupBy(F.col("lang").alias("band_lang")).agg(quartiles.alias("q"))
            .select("band_lang", (F.col("q")[1] - reach).alias("lowest"), (F.col("q")[1] + reach).alias("highest")))


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     lang_column: str = "lang", order: int = 4, min_words: int = 50,
                     max_repeat_percent: int = 50, core: float = 1.0, width: float = 4.0, frequent_windows: int = 1 << 21) -> DataFrame:
    """One row per text with its statistics and verdict.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short, or too many words in repeated
    runs), ``kept``, ``log_perplexity`` (natural log, per byte), and the band's
    ``lowest`` and ``highest`` (null for a language without long enough texts, which
    rejects nothing)."""
    spark = docs.sparkSession
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), docs[lang_column].alias("lang"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    models = CoarseModels([r["lang"] for r in rows.select("lang").distinct().collect()], order)
    texts = rows.select("text", "lang")
    first = spark.sparkContext.broadcast(models.fit(count_windows(texts, lambda *chunk: models.windows(*chunk)[0]).toArrow()))

    def measure_first(batches):
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(0)):
                lang = batch.column(1).slice(low, high - low)
                n_words = np.bincount(word_spans(data, offsets)[2], minlength=high - low)
                yield pa.RecordBatch.from_arrays([lang, pa.array(n_words), pa.array(first.value.log_perplexity(*first.value.windows(data, offsets, lang)))],
                                                 ["lang", "n_words", "log_perplexity"])

    # what the coarse models find usual in their language is what the others learn from
    usual = {r["band_lang"]: (r["lowest"], r["highest"]) for r in
             _bands(texts.mapInArrow(measure_first, f"lang {types['lang']}, n_words long, log_perplexity double"), min_words, core).collect()}

    def windows_of(data, offsets, languages):
        lowest, highest = np.array([usual.get(name, (-np.inf, np.inf)) for name in languages.to_pylist()]).reshape(-1, 2).T
        surprise = first.value.log_perplexity(*first.value.windows(data, offsets, languages))
        keys, bounds = models.byte_windows(data, offsets, languages, order)
        return keys | np.repeat(np.where((surprise >= lowest) & (surprise <= highest), 0, NOT_LEARNED), np.diff(bounds))

    windows = (count_windows(texts, windows_of).groupBy(F.col("key").bitwiseAND(NOT_LEARNED - 1).alias("key"))
               .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("key") < NOT_LEARNED, F.col("n")).otherwise(0)).alias("learned")))
    windows = stage(window_values(stage(windows, "quality-windows"), order), "quality-values")
    distinct = windows.count()
    seldom = 0 if distinct <= frequent_windows else windows.agg(F.percentile_approx("n", 1 - frequent_windows / distinct, 10_000)).first()[0]
    often = windows.where(F.col("n") > seldom).select("key", "value").toArrow().sort_by("key")
    often = often["key"].to_numpy(), often["value"].to_numpy()
    value_of = spark.sparkContext.broadcast(WindowValues(partial(_find, *often, missing=np.nan), often[0], table_bits=20))

    def measure(batches):
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1)):
                part = batch.slice(low, high - low)
                found = text_statistics(data, offsets)
                keys, bounds = models.byte_windows(data, offsets, part.column(2), order)
                values = value_of.value(keys)
                joined = np.isnan(values)
                total = np.add.reduceat(np.where(joined, 0.0, values), bounds[:-1])
                rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(joined)])[bounds], pa.int32()), pa.array(keys[joined]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), *[pa.array(v.astype(np.int64)) for v in found.values()],
                     pa.array(np.diff(bounds)), pa.array(total), rest], ["id", "lang", *found, "length", "total", "rest"])

    scored = stage(rows.mapInArrow(
        measure, f"id {types['id']}, lang {types['lang']}, n_words bigint, word_chars bigint, n_symbols bigint, "
                 "n_dup_lines bigint, n_repeat_words bigint, length bigint, total double, rest array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "quality-scored")
    rest = (scored.select("row", F.explode("rest").alias("key")).join(windows.where(F.col("n") <= seldom), "key")
            .groupBy("row").agg(F.sum("value").alias("rest_total")))
    measured = stage(scored.drop("rest").join(rest, "row", "left").withColumn(
        "log_perplexity", -(F.col("total") + F.coalesce("rest_total", F.lit(0.0))) / F.col("length")), "quality")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("lowest"), F.col("highest")), F.lit(True))
    return (measured.join(_bands(measured, min_words, width), F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"), (~failed & inside).alias("kept"),
                    "log_perplexity", "lowest", "highest"))


def query_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its text statistics and its language's perplexity band."""
    return quality_verdicts(load_table(spark, folder, "documents"))
