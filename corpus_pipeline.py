"""Corpus preprocessing pipeline: language and toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the output of the previous stage, and the data directory. Every stage
except the last returns rows of ``documents`` unmodified, including any extra columns. All stages accept
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillcast.llm import bpe, jobs, language, mixing, near_duplicates, toxicity
from tillcast.llm.columns import word_count
from tillcast.sources import filesystem
from tillcast.sources.inputs import Inputs
from tillcast.sources.warehouse import Warehouse

# Manifest file in a completed stage's output directory. Stores the fingerprint of the input corpus.
INPUTS_MANIFEST = "_made_from"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in one of the corpus languages. Null texts and texts without letters are dropped."""
    model = language.fit(jobs.read_table(spark, sf_dir, "documents"))
    return (
        language.identify_language(_wrap_rows(docs), model)
        .filter("is_known")
        .select("doc.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are kept."""
    model = toxicity.fit(
        jobs.read_table(spark, sf_dir, "documents"),
        jobs.read_table(spark, sf_dir, "labels"),
    )
    return (
        toxicity.score(_wrap_rows(docs), model).filter("predicted = 0").select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group with 80% five-word shingle overlap. Texts without words are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero to three times so that word counts per source follow the source weights.

    Upsampled copies keep the original ``doc_id``. Texts without words add nothing to the mix and are dropped.
    """
    return mixing.mix(
        docs,
        mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS),
        word_count("text"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and the decoded text. Null text is treated as empty."""
    encoded_df = bpe.encode_and_decode(docs, jobs.load_vocabulary())
    return encoded_df.select(
        "doc_id", *jobs.token_summary(), "lang", "source", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes a Parquet table that the next stage reads.

    With ``resume``, skip the leading stages that a previous run completed in ``output_dir``, provided
    that the ``documents`` and ``labels`` files have not changed since.
    """
    warehouse = Warehouse.for_job(spark, "corpus_pipeline", output_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    input_fingerprint = (
        Inputs(spark, sf_dir).fingerprint("documents", "labels") if output_dir else ""
    )
    for name, stage in STAGES:
        manifest_path = f"{warehouse.path(name)}/{INPUTS_MANIFEST}"
        if (
            resume := resume
            and filesystem.read_line(spark, manifest_path) == input_fingerprint
        ):
            docs = warehouse.read(name)
        else:
            docs = warehouse.replace(name, stage(spark, docs, sf_dir))
            filesystem.write_line(spark, manifest_path, input_fingerprint)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``text``, so operator output cannot overwrite input columns."""
    return docs.select(struct("*").alias("doc"), "text")
