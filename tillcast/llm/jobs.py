"""Jobs that run the corpus operators on the tables in a data directory, with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length, sha2, size

from tillcast.llm import (
    bpe,
    fingerprints,
    language,
    main_text,
    mixing,
    near_duplicates,
    quality,
    toxicity,
    url_filter,
    vector_search,
)
from tillcast.llm.columns import word_count
from tillcast.llm.examples import in_fold
from tillcast.llm.url_filter import ALLOW, BLOCK, Rule
from tillcast.sources.warehouse import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# (number of folds, holdout fold). The holdout is excluded from training so that accuracy can be measured.
LABEL_FOLD = (3, 1)
LANGUAGE_FOLD = (4, 2)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {TOKENIZER_FILE}, or set TOKENIZER_DIR"
        )
    return bpe.read_vocabulary(os.path.join(directory, TOKENIZER_FILE))


def token_summary() -> list[Column]:
    """Return the token count and SHA-256 digest columns used to compare tokenizations."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(docs, load_vocabulary(tokenizer_dir)).select(
        "doc_id", *token_summary()
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of every embedding whose id is a multiple of ``query_step``.

    Components are quantized by rounding down to multiples of 1/256, so the scores are exact integers.
    """
    vectors = vector_search.quantize(
        read_table(spark, data_dir, "embeddings"), "embedding", 256
    )
    queries = vectors.filter(col("vec_id") % query_step == 0)
    return vector_search.top_k(vector_search.build_forest(vectors), queries, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate toxic sentences. One third is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", *LABEL_FOLD)
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "offending"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text. One quarter is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", *LANGUAGE_FOLD)
    model = language.fit(docs.filter(~is_held_out))
    return language.identify_language(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site templates and other boilerplate."""
    extracted = main_text.extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_subtrees")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL, and report the matching rule or terms."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One third is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", *LABEL_FOLD)
    model = quality.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return quality.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 2
) -> DataFrame:
    """Group documents whose shingles have at least 80% Jaccard similarity, and flag the first in each group."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_duplicate_groups(
        docs, near_duplicates.MinHashConfig(shingle_words)
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, *, chunk_bytes: int = 32
) -> DataFrame:
    """Fingerprint every document as ``chunks``, so later versions can be compared without the original text."""
    chunks = fingerprints.fingerprint("text", chunk_bytes).alias("chunks")
    return read_table(spark, data_dir, "documents").select("doc_id", chunks)


def source_mix(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Compute the words to sample per document for a corpus-sized mix, using each document at most three times."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "word_counts"
    )
    plan = mixing.plan_mix(
        doc_sizes,
        mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        col("size"),
        seed=seed,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken")
