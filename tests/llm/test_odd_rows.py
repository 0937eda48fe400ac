"""Every text operator returns one row for each input row, whatever the rows hold."""

import json

import pytest
from pyspark.sql import functions as F

from carrel.llm.langid import identify_language
from carrel.llm.lines import repeated_lines
from carrel.llm.mixing import mix_sources
from carrel.llm.ppm import held_out_fold, score_texts
from carrel.llm.quality import quality_verdicts
from carrel.llm.repeats import repeated_passages
from carrel.llm.sharding import balanced_shards
from carrel.llm.similar import similarity_components
from carrel.llm.tokenizer import TOKENIZER_FILE, byte_signs, encode_texts

SCHEMA = ("doc_id long, text string, lang string, source string, "
          "id string, row int, n int, size int, line string, key int, shard int, slot int")


def odd_rows():
    # made-up texts: null, empty, blank, repeated, ties, and one of 300,000 characters
    plain = "the quick brown fox jumps over the lazy dog while it rains in the north "
    texts = [None, "", " \n\t", "one", plain, plain, plain * 8, plain * 8, "été 漢字 😀 " * 60, "word " * 60_000, "a\n\nb\r\na"]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "web") for i, t in enumerate(texts)]
    rows += [rows[4], rows[7], (None, plain, None, None), (None, None, None, None)]
    return [(*r, "x", 1, 2, 3, "y", 4, 5, 6) for r in rows]


@pytest.fixture(scope="module")
def tokenizer_file(tmp_path_factory):
    signs = list(byte_signs().values())
    tokens = signs + [s + "</w>" for s in signs]
    merges = [("t", "h"), ("th", "e</w>"), ("o", "w")]
    tokens += ["".join(m) for m in merges]
    path = tmp_path_factory.mktemp("tokenizer") / TOKENIZER_FILE
    path.write_text(json.dumps({"model": {"vocab": {t: i for i, t in enumerate(tokens)}, "merges": merges}, "added_tokens": []}))
    return str(path)


OPERATORS = {
    "shards": balanced_shards,
    "similar": similarity_components,
    "scores": lambda d: score_texts(d, held_out_fold(d["doc_id"])),
    "quality": quality_verdicts,
    "passages": repeated_passages,
    "language": lambda d: identify_language(d, F.lit(True)),
    "lines": repeated_lines,
    "mix": lambda d: mix_sources(d)[0],
}


@pytest.mark.parametrize("name", [*OPERATORS, "tokens"])
def test_odd_and_empty_tables(spark, tokenizer_file, name):
    operator = OPERATORS.get(name) or (lambda d: encode_texts(d, tokenizer_file))
    rows = odd_rows()
    found = operator(spark.createDataFrame(rows, SCHEMA)).collect()
    order = lambda ids: sorted(ids, key=lambda i: (i is None, i))
    assert order(r.doc_id for r in found) == order(r[0] for r in rows)
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pipeline_stages(spark, tokenizer_file, scratch, monkeypatch):
    import os

    import corpus_pipeline
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer_file))
    # made-up documents of 80 different words each; two are near copies, one is too short
    text = lambda i: "\n".join(" ".join(f"{'abcdefgh'[w % 8]}{'lmnopqrs'[i % 8]}{w * 7 + i * 131}" for w in range(line, line + 20)) for line in (0, 20, 40, 60))
    rows = [(i, text(i), "en", "web", 0) for i in range(12)] + [(12, text(3) + " more", "en", "web", 0), (13, "short", "en", "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    found = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in found.collect()} == set(range(12))
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality rules"
