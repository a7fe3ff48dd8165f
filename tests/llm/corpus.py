"""Synthetic texts and DataFrames for the corpus operator tests."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.session import create_local_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka mi to ra shi nu ko ya".split(),
    "bb": "str ung berg lich sch ein wald pf".split(),
    "cc": "ло ва ни ко да мир ст ре".split(),
}


def generate_text(seed: int, n_words: int = 60, language: str = "aa") -> str:
    """Generate deterministic synthetic text in ten-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return create_local_frame(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder string columns with the given names, plus one whose name requires quoting."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "odd.name")))


def assert_only_output_columns_replaced(
    result_df: DataFrame, output_cols: Iterable[str], preserved_cols: Iterable[str]
) -> None:
    """Assert that only the operator's output columns overwrote those added by :func:`with_conflicting_columns`."""
    row = result_df.first()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert all(row[name] != "mine" for name in output_cols)
    assert all(row[name] == "mine" for name in (*preserved_cols, "odd.name"))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def remainder(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds
