"""Word statistics over a text corpus.

The corpus is a DataFrame with one text line per row (``text_lines.value``, or
``carrel.sources.files.read_lines`` over text files).  Tokenization stays in
Spark expressions (``carrel.functions.text``); counting is a grouped aggregate
that Spark combines map-side, so a very frequent word becomes one partial row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.functions.text import normalized_tokens, raw_tokens
from carrel.operators.relational import having_min_count, top_k
from carrel.plans.exports import JobRun, store_report
from carrel.session import output_root
from carrel.sources.files import read_lines
from carrel.sources.sinks import new_run_folder
from carrel.sources.tables import load_table


def tokens(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row per raw token: ``word``."""
    return lines.select(F.explode(raw_tokens(text)).alias("word"))


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of every raw token: ``(word, n)``."""
    return tokens(lines, text).groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def repeated_words(lines: DataFrame, text: str = "value", min_count: int = 2) -> DataFrame:
    """Raw tokens seen at least ``min_count`` times: ``(word, n)``."""
    return having_min_count(word_count(lines, text), min_count)


def frequent_words(lines: DataFrame, text: str = "value", min_len: int = 5,
                   min_count: int = 11) -> DataFrame:
    """Normalized words of at least ``min_len`` code points seen at least
    ``min_count`` times: ``(word, n)``."""
    words = lines.select(F.explode(normalized_tokens(text, min_len)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return having_min_count(counts, min_count)


def validate_k(k) -> int:
    """``k`` as an integer of at least 1; a non-integer ``k`` is an error."""
    if isinstance(k, bool):
        raise ValueError(f"k must be an integer, not {k!r}")
    if isinstance(k, int):
        value = k
    elif isinstance(k, str) and k.strip().lstrip("+-").isdigit():
        value = int(k.strip())
    else:
        raise ValueError(f"k must be an integer, not {k!r}")
    return max(value, 1)


def _word_order():
    return [F.col("n").desc(), F.col("word").asc()]


def top_k_words(lines: DataFrame, k=10, text: str = "value") -> DataFrame:
    """The ``k`` most frequent raw tokens, by count descending then word in
    code-point order (which also settles ties at rank k)."""
    return top_k(word_count(lines, text), validate_k(k), _word_order())


def _token_rows(lines: DataFrame, text: str) -> DataFrame:
    """One row per token, plus one row with a null token for each line without
    tokens; ``first`` marks one row of every line."""
    exploded = lines.select(F.posexplode_outer(raw_tokens(text)).alias("pos", "word"))
    return exploded.select("word", F.coalesce(F.col("pos") == 0, F.lit(True)).alias("first"))


def corpus_stats(lines: DataFrame, text: str = "value") -> DataFrame:
    """Lines, raw tokens and distinct raw tokens of the corpus, in one row.

    One scan: every token becomes a row (a line without tokens a single null
    row), and one aggregate counts lines, tokens and distinct tokens.  The
    distinct count is planned as a grouping by word, never by collecting the
    vocabulary into one task."""
    rows = _token_rows(lines, text)
    return rows.agg(F.count_if("first").cast("bigint").alias("n_lines"),
                    F.count("word").cast("bigint").alias("n_tokens"),
                    F.count_distinct("word").cast("bigint").alias("n_distinct"))


def distinct_words_approx(lines: DataFrame, text: str = "value", rsd: float = 0.015) -> DataFrame:
    """Exact line and token counts and an estimate of the distinct tokens
    (HyperLogLog++, relative standard deviation ``rsd``) in one scan and one
    aggregate whose state is a fixed-size sketch."""
    rows = _token_rows(lines, text)
    return rows.agg(F.count_if("first").cast("bigint").alias("n_lines"),
                    F.count("word").cast("bigint").alias("n_tokens"),
                    F.approx_count_distinct("word", rsd).cast("bigint").alias("n_distinct"))


def top_k_words_approx(lines: DataFrame, k: int = 10, text: str = "value", tracked: int = 10_000) -> DataFrame:
    """Approximate ``k`` most frequent raw tokens, from Spark's frequent-items sketch with
    ``tracked`` places.

    The sketch leaves out words that it cannot tell from rare ones.  If that makes fewer
    than ``k``, other words of the corpus follow with count 1; their true counts
    lie within the sketch's error.  They are the least words of ``2 * k`` hash classes,
    found in the same pass."""
    k = validate_k(k)
    words = tokens(lines, text)
    own_class = F.pmod(F.xxhash64("word"), F.lit(2 * k))
    found = words.agg(F.expr(f"approx_top_k(word, {k}, {max(tracked, 4 * k)})").alias("frequent"),
                      F.array_compact(F.array(*[F.min(F.when(own_class == i, F.col("word"))) for i in range(2 * k)])).alias("others"))
    listed = F.concat(F.transform("frequent", lambda f: F.struct(f["item"].alias("word"), f["count"].alias("n"))),
                      F.transform("others", lambda w: F.struct(w.alias("word"), F.lit(1).cast("bigint").alias("n"))))
    return top_k(found.select(F.inline(listed)).groupBy("word").agg(F.max("n").alias("n")), k, _word_order())


# --------------------------------------------------------------------------- jobs over text files

def run_frequent_words_job(spark: SparkSession, paths, root: str | None = None,
                           min_len: int = 5, min_count: int = 11) -> JobRun:
    """Read the corpus as lines of text files and write the frequent words as
    tab-separated text into a new run folder."""
    folder = new_run_folder(root or output_root(spark), "frequent_words_job")
    result = frequent_words(read_lines(spark, paths), "value", min_len, min_count)
    return JobRun(folder, store_report(folder, result))


def run_top_k_words_job(spark: SparkSession, paths, k=10, root: str | None = None) -> JobRun:
    """Validate ``k`` before reading anything, then write the top-k raw tokens
    of the text files as one tab-separated file in row order."""
    k = validate_k(k)
    folder = new_run_folder(root or output_root(spark), "top_k_words_job")
    result = top_k_words(read_lines(spark, paths), k)
    return JobRun(folder, store_report(folder, result, _word_order()))


# --------------------------------------------------------------------------- entry points

def _lines(spark, folder):
    return load_table(spark, folder, "text_lines")


def query_word_count(spark, folder):
    return word_count(_lines(spark, folder))


def query_repeated_words(spark, folder, min_count: int = 2):
    return repeated_words(_lines(spark, folder), min_count=min_count)


def query_corpus_stats(spark, folder):
    return corpus_stats(_lines(spark, folder))


def query_distinct_words_approx(spark, folder):
    return distinct_words_approx(_lines(spark, folder))


def query_top_k_words_approx(spark, folder, k: int = 10):
    return top_k_words_approx(_lines(spark, folder), k)


def query_frequent_words(spark, folder):
    return frequent_words(_lines(spark, folder))


def query_top_k_words(spark, folder, k=10):
    return top_k_words(_lines(spark, folder), k)


# --------------------------------------------------------------------------- reference SQL

_RAW_TOKENS = r"""
tok AS (
  SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f\x0B]+')) AS word FROM text_lines),
w AS (SELECT word FROM tok WHERE word <> '')"""

WORD_COUNT_SQL = f"""
WITH {_RAW_TOKENS}
SELECT word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY word
"""

REPEATED_WORDS_SQL = f"""
WITH {_RAW_TOKENS}
SELECT word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY word HAVING count(*) >= 2
"""

TOP_K_WORDS_SQL = f"""
WITH {_RAW_TOKENS}
SELECT word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY word ORDER BY n DESC, word LIMIT 10
"""

CORPUS_STATS_SQL = f"""
WITH {_RAW_TOKENS}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM text_lines) AS n_lines,
       CAST(count(*) AS BIGINT) AS n_tokens, CAST(count(DISTINCT word) AS BIGINT) AS n_distinct
FROM w
"""
