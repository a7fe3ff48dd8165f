"""Tests that BPE encoding and decoding match the reference ``tokenizers`` library."""

from __future__ import annotations

import os
import subprocess
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_only_output_columns_replaced,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, index_by_key
from tillcast.llm import bpe, jobs
from tillcast.session import create_local_frame

FRAGMENTS = [
    *" \n\t\r\xa0\x1c'sdtma1é中!",
    "  ",
    "'ll",
    "'re",
    "ve",
    "<|endoftext|>",
    "<|",
    "the",
    "\U0001f600",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert_same_rows(jobs.token_digests(spark, sample_dir), expected)


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_arbitrary_text_matches_reference_tokenizer(
    vocabulary, library, texts
):
    ids = bpe._encode(pa.array(texts), vocabulary)
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert bpe._decode(ids, vocabulary).to_pylist() == texts


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a\u0558b's",
        "\0",
        "a" * 5001,
        "ab" * 999,
        generate_text(1, 50_000),
    ]
    rows = index_by_key(
        bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        assert (
            rows[doc_id]["token_ids"]
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert rows[doc_id]["decoded"] == (text or "")


def test_rows_stay_aligned_when_batch_exceeds_slice_size(spark, vocabulary):
    docs = spark.range(0, 30, numPartitions=1).selectExpr(
        "repeat(concat(id, ' words '), 50000) AS text"
    )
    assert (
        bpe.encode_and_decode(docs, vocabulary).filter("decoded = text").count() == 30
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [15496, None, -1, 10**6, 50256],
        library.encode("中").ids[:1] + [127],
    ]
    decoded_df = bpe.decode(
        create_local_frame(
            spark, list(enumerate(id_lists)), "id int, token_ids array<int>"
        ),
        vocabulary,
    )
    expected = ["", "", "Hello<|endoftext|>", library.decode(id_lists[3])]
    assert_same_rows(decoded_df.select("id", "decoded"), enumerate(expected))


def test_handles_empty_input_and_conflicting_columns(spark, vocabulary):
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).collect() == []
    docs = with_conflicting_columns(
        documents(spark, ["one"]), "token_ids", "DECODED", "_fields"
    )
    assert_only_output_columns_replaced(
        bpe.encode_and_decode(docs, vocabulary), ["token_ids", "decoded"], ["_fields"]
    )


def test_encoder_unpickles_without_package_installed(vocabulary, tmp_path):
    script = "import pickle, sys; sys.modules['tillcast'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps([bpe._encode, bpe._decode, vocabulary])
    subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
