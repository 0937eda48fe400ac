"""From raw documents to training tokens, in five stages.

Quality rules reject documents; lines that recur in other documents than copies go; one
document of each group of near duplicates stays; sources are mixed to their target
weights, which repeats documents of wanted sources and leaves out some of others; and
what is left is encoded.

A stage takes the documents that the one before kept and returns documents with the
same columns; the last returns tokens.  Each result is written and read again, so a
failure costs one stage at most.  Rows are told apart by a number given at the start of
a stage, so null and repeated ids do no harm.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.lines import repeated_lines, without_lines
from carrel.llm.mixing import mix_sources
from carrel.llm.quality import quality_verdicts
from carrel.llm.similar import similarity_components
from carrel.llm.staging import stage
from carrel.llm.tokenizer import TOKENIZER_FILE, encode_texts
from carrel.sources.tables import load_table

ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    return stage(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text statistics and their language's perplexity band."""
    rows = _numbered(docs)
    rejected = quality_verdicts(rows, id_column=ROW).where("not kept").select(ROW)
    return rows.join(rejected, ROW, "left_anti").select(*docs.columns)


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without later occurrences of boilerplate lines.  Copied documents
    keep theirs, so that the next stage can tell what they are copies of."""
    rows = _numbered(docs)
    return without_lines(rows, repeated_lines(rows, id_column=ROW, spread=0.5), id_column=ROW).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    rows = _numbered(docs)
    groups = similarity_components(rows, id_column=ROW).join(rows.select(ROW, "doc_id"), ROW)
    first = F.min_by(ROW, F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias(ROW)
    return rows.join(groups.groupBy("component_id").agg(first), ROW, "left_semi").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix comes to it.  Documents are not cut: the one at
    which a source's target is reached stays whole."""
    rows = _numbered(docs)
    ids, mix = mix_sources(rows, id_column=ROW)
    taken = mix.select("row", "turn").distinct().join(ids.select("row", ROW), "row")
    return rows.join(taken.select(ROW), ROW).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the vocabulary in ``TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", remove_recurring_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix_to_weights),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
