"""The language models behind the quality verdicts.  All texts are made up for the tests."""

import numpy as np
import pytest

from carrel.llm.quality import BYTE_BITS, KneserNey, _levels, quality_verdicts, window_values

WORDS = "le café du musée est fermé cet été mais la fée a cédé sa clé au curé".split()


def texts(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(WORDS, 60)), "fr") for i in range(40)] + [(i, " ".join(rng.choice(WORDS, 60)[::-1]).upper(), None) for i in range(40, 50)]
    return spark.createDataFrame([*rows, (50, rows[0][1].replace("é", "ë"), "fr"), (51, None, "fr")], "doc_id long, text string, lang string")


def test_letters_of_one_kind_are_told_apart(spark):
    found = {r.doc_id: r for r in quality_verdicts(texts(spark)).collect()}
    assert found[50].log_perplexity > found[0].log_perplexity + 0.1
    assert found[0].kept and not found[50].kept


def test_joined_windows_count_like_frequent_ones(spark):
    few, all_ = ({r.doc_id: r.log_perplexity for r in quality_verdicts(texts(spark), frequent_windows=n).collect()} for n in (20, 1 << 21))
    assert few == pytest.approx(all_)


@pytest.mark.parametrize("order", [3, 4, 5])
def test_parts_give_the_probabilities_of_one_model(spark, order):
    rng = np.random.default_rng(order)
    keys = np.unique(sum(rng.integers(97, 103, 3000) << (BYTE_BITS * i) for i in range(order)))
    learned = rng.integers(0, 6, (2, len(keys)))
    rows = [(int(k) | lang << (BYTE_BITS * order), 9, int(n)) for lang in (0, 1) for k, n in zip(keys, learned[lang])]
    windows = spark.createDataFrame(rows, "key long, n long, learned long").repartition(5)
    got = {r.key: r.value for r in window_values(windows, order).select("key", "value").collect()}
    for lang in (0, 1):
        seen = learned[lang] > 0
        want = KneserNey.fit(_levels(keys[seen], learned[lang][seen], order, BYTE_BITS), BYTE_BITS).log_probability(keys)
        assert [got[int(k) | lang << (BYTE_BITS * order)] for k in keys] == pytest.approx(list(want))
