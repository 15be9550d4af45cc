"""Queries that run each operator on the `documents` table of a corpus directory, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from tradehall.llm.bpe import round_trip
from tradehall.llm.corpus import prepare_texts, read_table
from tradehall.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from tradehall.llm.lsh_forest import jaccard_join
from tradehall.llm.minhash import find_near_duplicates
from tradehall.llm.mixing import sample_mix, assign_cyclic_weights
from tradehall.llm.passages import find_repeated_passages
from tradehall.llm.pieces import tokenizer_path
from tradehall.llm.quality import score_quality
from tradehall.llm.surrogates import replace_entities
from tradehall.llm.token_files import read_token_files, write_token_files
from tradehall.operators.joins import aggregate
from tradehall.sources.scratch import new_folder

# Documents have no URL, so `source` serves as the host and `lang` as the site section.
SITE_LEVELS = ("source", "lang")
SOURCE_WEIGHTS = (5, 2, 1)
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.tradehall.surrogateSecret"
_DEMO_KEY = "a public key for trial runs"

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document by its text and site, training on the corpus's `labels` table."""
    return score_quality(
        read_table(spark, corpus_dir),
        read_table(spark, corpus_dir, "labels"),
        SITE_LEVELS,
    )


def similar_document_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster and link count from the LSH forest Jaccard similarity join."""
    return jaccard_join(read_table(spark, corpus_dir))


def minhash_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count, using MinHash LSH banding."""
    return find_near_duplicates(read_table(spark, corpus_dir))


def copied_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return find_repeated_passages(read_table(spark, corpus_dir))


def pseudonymized_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text. The default key is public; set `SURROGATE_KEY_SETTING` for any real use."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)
    return replace_entities(
        read_table(spark, corpus_dir).select("doc_id", "text"), secret_key
    )


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning the token count and digests of the token IDs and decoded text."""
    texts = read_table(spark, corpus_dir).select("doc_id", "text")
    return round_trip(
        texts, tokenizer_file or tokenizer_path(WORD_VOCABULARY)
    ).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 as n_tokens",
        "sha2(packed_ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, with a digest of the normalized text."""
    docs = read_table(spark, corpus_dir)
    digest = sha2(normalize_whitespace(col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(docs).join(
        prepare_texts(docs).select("doc_id", digest), "doc_id"
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sample sources according to `SOURCE_WEIGHTS` and return the number of words drawn from each document."""
    docs = read_table(spark, corpus_dir)
    mix = sample_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_word_counts = aggregate(mix.draws, "doc_id", taken="sum(words)")
    return mix.documents.join(sampled_word_counts, "doc_id", "left").fillna(0, "taken")


def token_file_contents(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    token_dir = output_dir or new_folder(spark, "tokens")
    vocabulary_path = tokenizer_file or tokenizer_path(BYTE_VOCABULARY)
    write_token_files(
        read_table(spark, corpus_dir), token_dir, vocabulary_path, END_OF_DOCUMENT_ID
    )
    tokenized_docs = read_token_files(spark, token_dir, packed=True)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) as ids_crc32"
    )
