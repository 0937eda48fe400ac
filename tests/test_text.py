import collections
import glob
import os
import re
import unicodedata

import pytest

from carrel.plans import text as T
from carrel.sources.tables import load_table
from tests.oracle import assert_same, sql_rows

WS = re.compile(r"[ \t\n\r\f\v]+")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", [
    (T.query_word_count, T.WORD_COUNT_SQL, False),
    (T.query_repeated_words, T.REPEATED_WORDS_SQL, False),
    (T.query_top_k_words, T.TOP_K_WORDS_SQL, True),
    (T.query_corpus_stats, T.CORPUS_STATS_SQL, False),
], ids=["word_count", "repeated_words", "top_k_words", "corpus_stats"])
def test_matches_sql(spark, data_root, folder_name, query, sql, ordered):
    folder = os.path.join(data_root, folder_name)
    assert_same(query(spark, folder), folder, sql, ordered=ordered)


def _values(folder):
    return [v for (v,) in sql_rows(folder, "SELECT value FROM text_lines")]


def _normalized(line):
    lowered = line.lower()
    cleaned = "".join(" " if unicodedata.category(c).startswith("P") else c for c in lowered)
    return [w for w in WS.split(cleaned) if w]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_frequent_words_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    counts = collections.Counter(w for v in _values(folder) for w in _normalized(v) if len(w) >= 5)
    want = {w: n for w, n in counts.items() if n >= 11}
    got = {r.word: r.n for r in T.query_frequent_words(spark, folder).collect()}
    assert got == want


def test_tokenizers_on_odd_text(spark):
    # made-up lines: indentation, tabs, vertical tab, footnote marks, dashes, ellipsis,
    # curly apostrophes, a dotted capital I, symbols and emoji
    rows = [("  Data, data\tDATA\x0bdata—data…",), ("",), ("   ",), ("word[12] l’été $100 +plus 🚀rocket",),
            ("İstanbul İstanbul",)]
    df = spark.createDataFrame(rows, "value string")
    raw = {r.word: r.n for r in T.word_count(df).collect()}
    assert "" not in raw
    assert raw["Data,"] == 1 and raw["data"] == 1 and raw["data—data…"] == 1
    norm = {r.word: r.n for r in T.frequent_words(df, min_len=1, min_count=1).collect()}
    assert norm["data"] == 5 and norm["word"] == 1 and norm["12"] == 1
    assert norm["$100"] == 1 and norm["+plus"] == 1 and norm["🚀rocket"] == 1
    assert norm["l"] == 1 and norm["été"] == 1
    assert norm["i̇stanbul"] == 2
    five = {r.word for r in T.frequent_words(df, min_len=5, min_count=1).collect()}
    assert "data" not in five and "i̇stanbul" in five


def test_k_validation():
    assert T.validate_k(0) == 1 and T.validate_k(-3) == 1 and T.validate_k("7") == 7
    for bad in ("ten", 2.5, "3.0", None, True):
        with pytest.raises(ValueError):
            T.validate_k(bad)


def test_top_k_is_head_of_full_count(spark, sf001):
    lines = load_table(spark, sf001, "text_lines")
    full = sorted(((r.word, r.n) for r in T.word_count(lines).collect()), key=lambda x: (-x[1], x[0].encode()))
    for k in (1, 10, 25):
        assert [(r.word, r.n) for r in T.top_k_words(lines, k).collect()] == full[:k]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_approximations_within_bounds(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines = load_table(spark, folder, "text_lines")
    exact = {r.word: r.n for r in T.word_count(lines).collect()}
    total = sum(exact.values())
    est = T.top_k_words_approx(lines, 10).collect()
    assert len(est) == 10
    for r in est:
        assert abs(r.n - exact[r.word]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[9]
    listed = {r.word for r in est}
    for w, n in exact.items():
        if n > kth + 0.002 * total:
            assert w in listed
    row = T.distinct_words_approx(lines).collect()[0]
    stats = T.corpus_stats(lines).collect()[0]
    assert (row.n_lines, row.n_tokens) == (stats.n_lines, stats.n_tokens)
    assert abs(row.n_distinct - stats.n_distinct) <= 0.05 * stats.n_distinct


def test_approximate_top_k_lists_k_words_even_when_counts_are_flat(spark):
    # made-up corpora where every token occurs once
    for n in (3, 2_000, 60_000, 400_000):
        df = spark.range(n).selectExpr("'w' || id AS value")
        found = T.top_k_words_approx(df, 10).collect()
        assert len({r.word for r in found}) == min(n, 10) and all(r.n <= 1 + 0.001 * n for r in found)


def test_jobs_read_text_files_and_write_new_run_folders(spark, sf001, scratch):
    lines = load_table(spark, sf001, "text_lines")
    corpus = os.path.join(scratch, "corpus")
    lines.select("value").write.text(corpus)
    out = os.path.join(scratch, "runs")
    a = T.run_top_k_words_job(spark, corpus, 5, root=out)
    b = T.run_top_k_words_job(spark, corpus, "5", root=out)
    assert a.folder != b.folder
    want = [(r.word, r.n) for r in T.top_k_words(lines, 5).collect()]
    assert [(r.word, r.n) for r in a.result.collect()] == want
    files = glob.glob(os.path.join(a.folder, "report", "part-*"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        written = [tuple(line.rstrip("\n").split("\t")) for line in fh][1:]
    assert [(w, int(n)) for w, n in written] == want
    with pytest.raises(ValueError):
        T.run_top_k_words_job(spark, os.path.join(scratch, "missing"), "x", root=out)
    f = T.run_frequent_words_job(spark, corpus, root=out)
    assert sorted(f.result.collect()) == sorted(T.frequent_words(lines).collect())


def test_lower_case_mapping_matches_python(spark):
    from pyspark.sql import functions as F
    # made-up words: final and inner capital sigma, a sigma alone, a sigma before an
    # apostrophe and a combining mark, dotted capital I and sharp s
    words = ["ΣΟΦΟΣ", "ΟΔΟΣ.", "Σ", "ΑΣ1", "ΑΣΑ", "aΣ", "ΑΣ'Α", "ΑΣ́", "İstanbul", "STRAẞE", "ǅemal",
             "ΣΑΣ ΣΑΣ", "σ", "ΌΣΟΣ"]
    df = spark.createDataFrame([(w,) for w in words], "v string")
    got = [r[0] for r in df.select(F.lower("v")).collect()]
    assert got == [w.lower() for w in words]
