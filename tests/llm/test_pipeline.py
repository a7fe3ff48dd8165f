"""End-to-end tests that every pipeline stage is applied and clean documents pass through unchanged."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, with_conflicting_columns
from tillcast.session import create_local_frame

# This insult is made up for the test.
TOXIC_SENTENCE = " Mi grobnak to."
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "is_known",
    "id",
    "size",
    "copies",
    "doc",
    "token_ids",
)


def run_pipeline_on_rows(spark, data_dir, rows, labels):
    docs = with_conflicting_columns(
        create_local_frame(spark, rows, DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_local_frame(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), output_dir=f"{data_dir}/out")
    return docs.collect(), *(
        spark.read.parquet(f"{data_dir}/out/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        (
            n,
            generate_text(n, 60, "aa" if n % 2 else "bb"),
            "aa" if n % 2 else "bb",
            "pq"[n % 3 > 0],
        )
        for n in range(90)
    ]
    clean += [
        (90, generate_text(90, 20_000), None, None),
        (None, generate_text(91), "aa", "p"),
    ]
    unknown_lang = [
        (100, None, "aa", "p"),
        (101, "", None, "q"),
        (102, "12 34", "bb", None),
    ]
    unknown_lang += [(103, generate_text(103, 60, "cc"), None, "p")]
    toxic = [(n, generate_text(n) + TOXIC_SENTENCE, "aa", "p") for n in range(200, 220)]
    duplicates = [
        (300, clean[1][1], "aa", "q"),
        (301, clean[2][1] + " Ein.", "bb", "p"),
        clean[3],
    ]
    labels = [(n, 0) for n in range(60)] + [(n, 1) for n in range(200, 212)]
    docs, known_lang, non_toxic, deduplicated, mixed, tokenized = run_pipeline_on_rows(
        spark, tmp_path, clean + unknown_lang + toxic + duplicates, labels
    )

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(known_lang) == count_ids(clean + toxic + duplicates)
    assert count_ids(non_toxic) == count_ids(clean + duplicates)
    assert count_ids(deduplicated) == count_ids(clean)
    assert (
        set(mixed)
        <= set(deduplicated)
        <= set(non_toxic)
        <= set(known_lang)
        <= set(docs)
    )
    assert count_ids(mixed)[0] == 3 and count_ids(tokenized) == count_ids(mixed)
    digests = {row[0]: sha256(row[1].encode()).hexdigest() for row in clean}
    assert all(
        row["decoded_sha256"] == digests[row[0]]
        and row["n_tokens"] == len(row["token_ids"])
        for row in tokenized
    )


def test_interrupted_run_resumes_unless_inputs_changed(spark, tmp_path, monkeypatch):
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.filter("id > 0")

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        if len(stage_calls) == 2:
            raise InterruptedError
        return docs.filter("id > 1")

    def run_and_count(resume: bool = True) -> int:
        return corpus_pipeline.run(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out", resume=resume
        ).count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    for table in ("documents", "labels"):
        spark.range(5).write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(InterruptedError):
        run_and_count()
    assert (run_and_count(), run_and_count(), stage_calls) == (
        3,
        3,
        ["first", "second", "second"],
    )
    spark.range(5, 7).write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    assert (run_and_count(), run_and_count(resume=False), stage_calls[3:]) == (
        5,
        5,
        ["first", "second"] * 2,
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, [], []) == ([],) * 6
