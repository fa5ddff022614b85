"""Queries that run the corpus operators on a data directory's tables with production settings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size, struct

from tallyward.datasets import read_table
from tallyward.llm import text_measures as measures
from tallyward.llm.expressions import split_words
from tallyward.llm.html_text import extract_main_text
from tallyward.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    read_pieces,
)
from tallyward.llm.minhash import MinHash
from tallyward.llm.mixing import Target, fit_mixture, keyword_topic, sample_mixture
from tallyward.llm.near_duplicates import find_near_duplicates
from tallyward.llm.packing import tokenize_and_split, pack_pieces
from tallyward.llm.quality import (
    REPEATED_PASSAGES,
    TOO_SHORT,
    evaluate_quality,
    plan_cascade,
)
from tallyward.llm.token_counts import count_tokens
from tallyward.llm.token_store import read_token_store, write_token_store
from tallyward.llm.tokenizing import resolve_tokenizer_path
from tallyward.llm.url_filter import classify_urls
from tallyward.llm.url_rules import ALLOW, BLOCK, UrlRule
from tallyward.llm.vector_search import quantize, top_inner_products
from tallyward.workspace import new_folder_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
CONTEXT_TOKENS = 2048

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Documents have no topic column, so the topic is inferred by keyword matching.
TOPIC_PHRASES = {
    "legal": ("copyright", "license", "rights reserved"),
    "software": ("api_key", "password", "secret", "token"),
    "contact": ("@", "phone", "e-mail"),
}
# Downweight the largest sources, target 50% English, and slightly upweight small topics.
MIX_TARGETS = {
    "source": Target(exponent=0.5),
    "lang": Target({"en": 0.5}),
    "topic": Target(exponent=0.9),
}
MIX_KEEP = 0.6


def mix_documents(docs: DataFrame) -> DataFrame:
    """Return each input ``row`` with its topic, word count and ``MIX_TARGETS`` sampling result."""
    text = col("text").cast("string")
    annotated_docs = docs.select(
        "doc_id",
        "source",
        "lang",
        keyword_topic(text, TOPIC_PHRASES, "general").alias("topic"),
        size(split_words(text)).cast("long").alias("n_tokens"),
        struct("*").alias("row"),
    )
    return sample_mixture(
        annotated_docs, fit_mixture(annotated_docs, MIX_TARGETS, keep=MIX_KEEP)
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most 1,024 tokens and add a checksum to each."""
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language classifier on labeled documents, using the multilingual vocabulary."""
    return fit_language_model(
        docs, read_pieces(resolve_tokenizer_path(MULTILINGUAL_PIECES))
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens, returning one row per piece."""
    return pack_pieces(
        checksummed_pieces(read_table(spark, sf_dir, "documents")).drop("ids")
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a new token store and read back each document's location and checksum."""
    store_path = new_folder_path(spark, "token-store")
    docs = read_table(spark, sf_dir, "documents")
    write_token_store(
        docs, store_path, resolve_tokenizer_path(WORD_TOKENIZER), end_id=END_ID
    )
    return (
        read_token_store(spark, store_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 2,048-token context."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with boilerplate removed."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back on similarity to the rules' URLs."""
    verdicts = classify_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by quantized inner product."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicates(docs, MinHash(Fraction(85, 100))).drop("n_rows")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic measures and whether it fails the base rules or is kept."""
    docs = read_table(spark, sf_dir, "documents")
    report = (
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    )
    is_short, is_repetitive = (
        rule.rejects(lambda measure: col(measure.__name__))
        for rule in (TOO_SHORT, REPEATED_PASSAGES)
    )
    return evaluate_quality(docs, plan_cascade(docs), report=report).select(
        "doc_id",
        *(measure.__name__ for measure in report),
        (is_short | is_repetitive).alias("base_failed"),
        "kept",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = docs.withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability and whether it is selected for the mixture."""
    return mix_documents(read_table(spark, sf_dir, "documents")).drop("row")
