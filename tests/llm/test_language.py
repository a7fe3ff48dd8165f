"""Tests for hyperdimensional profile encoding and language identification on unseen text."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    assert_only_output_columns_replaced,
    documents,
    generate_text,
    remainder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import index_by_key
from tillcast.llm import jobs, language
from tillcast.session import create_local_frame

EXAMPLES = [
    (n, generate_text(n, 80, name), name)
    for n, name in enumerate(list(corpus.SYLLABLES) * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "aa"), (91, "12 34", "digits"), (None, "whatever", None)]
    return language.fit(
        create_local_frame(spark, EXAMPLES + invalid_rows, corpus.DOCUMENTS_SCHEMA)
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    rows = index_by_key(jobs.document_languages(spark, sample_dir), "doc_id")
    docs = read_table_rows(sample_dir, "documents")
    assert {doc_id: row["held_out"] for doc_id, row in rows.items()} == {
        doc["doc_id"]: remainder(doc["doc_id"], 4) == 2 for doc in docs
    }
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    held_out_docs = [doc for doc in docs if rows[doc["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [rows[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out_docs]
        )
        >= 0.99
    )


@pytest.mark.parametrize("size", [1, 3, 4])
def test_profile_equals_sum_of_bound_rotated_letter_vectors(size):
    encoder = language.Encoder(language.EncodingConfig(dimensions=64, ngram=size))
    texts = [
        "Ab, c!",
        "",
        "x",
        "İß 中文 12",
        generate_text(1, 400, "cc"),
        "ab " * 200_000 + "end",
    ]
    for text, profile in zip(texts, encoder.bundle(texts, np.arange(len(texts)))):
        letters = re.sub(
            " +",
            " ",
            "".join(
                c if c.isalpha() or c == "\u0307" else " " for c in f" {text.lower()} "
            ),
        )
        expected = np.zeros(64)
        for ngram in {
            letters[start : start + size] for start in range(len(letters) - size + 1)
        }:
            rotated = [
                np.roll(encoder.letter_vector(ord(c)), size - 1 - position)
                for position, c in enumerate(ngram)
            ]
            expected += np.prod(rotated, axis=0)
        assert (profile == expected).all()


def test_handles_edge_case_texts(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    texts = [
        None,
        "",
        "42 ...",
        "KAMI",
        "1 " * 400_000 + generate_text(99, 30, "cc"),
        "ελληνικά γράμματα και λέξεις εδώ",
    ]
    rows = index_by_key(
        language.identify_language(documents(spark, texts), model), "doc_id"
    )
    assert [rows[n][2:] for n in range(3)] == [("und", 0.0, False)] * 3
    assert [(rows[n]["lang_pred"], rows[n]["is_known"]) for n in (3, 4)] == [
        ("aa", True),
        ("cc", True),
    ]
    assert rows[5]["lang_pred"] in model.languages and not rows[5]["is_known"]


def test_prototypes_do_not_depend_on_partitioning(spark, model):
    refit_model = language.fit(
        create_local_frame(spark, EXAMPLES[::-1], corpus.DOCUMENTS_SCHEMA).repartition(
            7
        )
    )
    assert (refit_model.prototypes == model.prototypes).all()


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs = create_local_frame(
        spark,
        [(1, "same words", "zz"), (2, "same words", "mm")],
        corpus.DOCUMENTS_SCHEMA,
    )
    assert {
        row["lang_pred"]
        for row in language.identify_language(docs, language.fit(docs)).collect()
    } == {"mm"}
    with pytest.raises(ValueError, match="more than 1"):
        language.fit(docs, max_languages=1)


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark, model):
    empty_df = create_local_frame(spark, [], corpus.DOCUMENTS_SCHEMA)
    assert language.identify_language(empty_df, model).collect() == []
    docs = with_conflicting_columns(
        documents(spark, [generate_text(3)]), "score", "lang_pred", "language"
    )
    assert (
        language.identify_language(docs, language.fit(empty_df)).first()["lang_pred"]
        == "und"
    )
    predictions_df = language.identify_language(docs.union(docs), model)
    assert_only_output_columns_replaced(
        predictions_df, ["score", "lang_pred"], ["language"]
    )
    assert predictions_df.collect() == [predictions_df.first()] * 2
