"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns. Edge cases are handled as described in `tradehall.llm`:
null text is treated as empty, rows with the same `doc_id` count as one document until mixing
intentionally oversamples some, rows with a null `doc_id` are dropped, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehall.llm.bpe import encode_texts
from tradehall.llm.corpus import read_table
from tradehall.llm.exact_dedup import drop_exact_duplicates
from tradehall.llm.lsh_forest import drop_near_duplicates
from tradehall.llm.mixing import sample_documents, assign_cyclic_weights
from tradehall.llm.pieces import tokenizer_path
from tradehall.llm.quality import drop_low_quality
from tradehall.llm.queries import SITE_LEVELS, SOURCE_WEIGHTS, WORD_VOCABULARY
from tradehall.sources.scratch import new_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus's `labels` table."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"), SITE_LEVELS)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document in each group."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of the n-gram Jaccard similarity join."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Oversample or downsample whole documents to match the source weights, then shuffle them."""
    return sample_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its BPE token IDs."""
    return encode_texts(docs, tokenizer_path(WORD_VOCABULARY))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus's `documents` table.

    Each stage writes Parquet to `<output_dir>/<stage name>`, after which its intermediate tables are
    deleted. `output_dir` defaults to a new directory under the session's shared directory.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
