"""Tests for content-defined chunking, shift-resistant fingerprints and containment scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_only_output_columns_replaced,
    generate_text,
    with_conflicting_columns,
)
from tests.support import index_by_key, physical_plan
from tillcast.llm import columns, fingerprints
from tillcast.session import create_local_frame

PAIRS_SCHEMA = "name string, text string, other string"


def reference_chunk_boundaries(data: bytes, target_size: int) -> list[int]:
    boundaries, rolling_hash = [0], 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + int(fingerprints._GEAR_TABLE[byte])) % 2**16
        size = end - boundaries[-1]
        divisor = 4 * target_size if size <= target_size else target_size // 4
        if (
            (size >= target_size // 4 and rolling_hash < 2**16 // divisor)
            or size == 4 * target_size
            or end == len(data)
        ):
            boundaries.append(end)
    return boundaries


@pytest.mark.parametrize("normal", [8, 32, 256])
def test_chunk_boundaries_match_reference_rolling_hash(normal):
    for text in ["", "x", "a" * 3000, generate_text(1, 2000, "cc")]:
        assert fingerprints.chunk_boundaries(
            text.encode(), normal
        ) == reference_chunk_boundaries(text.encode(), normal)


def test_chunk_sizes_are_close_to_target_size():
    sizes = np.diff(
        fingerprints.chunk_boundaries(generate_text(2, 20_000).encode(), 64)
    )
    assert 56 < sizes.mean() < 80 and sizes.std() < 0.4 * sizes.mean()


def test_containment(spark):
    text = generate_text(3, 1500)
    long_text = generate_text(4, 200_000, "bb")
    cases = {
        "same": (text, text, 1, 1),
        "shifted": (text, "A new start. " + text, 0.98, 1),
        "inside": (text, f"{generate_text(5)} {text} {long_text}", 0.97, 1),
        "half": (text, text[len(text) // 2 :], 0.45, 0.51),
        "other": (text, generate_text(6, 1500), 0, 0.02),
        "late edit": (long_text, long_text[:-50], 0.99, 0.999999),
        "repetitive": ("ha " * 9000, "ha " * 9000, 1, 1),
        "both empty": (None, "", 1, 1),
        "empty": ("", text, 0, 0),
        "against empty": (text, None, 0, 0),
    }
    pairs_df = create_local_frame(
        spark, [(name, *case) for name, case in cases.items()], PAIRS_SCHEMA
    )
    result_df = fingerprints.compare_fingerprints(
        pairs_df, {"other": "other"}
    ).withColumn("printed", fingerprints.to_hex("chunks"))
    rows = index_by_key(result_df, "name")
    for name, (_, _, min_score, max_score) in cases.items():
        assert min_score <= rows[name]["near_other"] <= max_score, name
    assert (
        rows["same"]["chunks"]
        == rows["same"]["other_chunks"]
        == sorted(set(rows["half"]["chunks"]))
    )
    assert sum(chunk % 2**16 for chunk in rows["same"]["chunks"]) == len(text.encode())
    assert rows["same"]["printed"] == "".join(
        f"{chunk:016X}" for chunk in rows["same"]["chunks"]
    )
    assert rows["empty"]["printed"] == "" and len(rows["repetitive"]["chunks"]) < 9


def test_all_text_columns_share_one_arrow_eval_node(spark):
    pairs_df = create_local_frame(spark, [("one", "two", "three")], PAIRS_SCHEMA)
    assert (
        physical_plan(
            fingerprints.compare_fingerprints(pairs_df, {"a": "name", "b": "other"})
        ).count("ArrowEvalPython")
        == 1
    )


def test_multi_text_rows_are_sliced_by_byte_size(monkeypatch):
    monkeypatch.setattr(columns, "SLICE_BYTES", 10)
    rows = pa.array(
        [
            [b"skipped"],
            [b"abc", b"d"],
            [b"", b"efgh"],
            [b"i" * 30, b"j"],
            [b"", b""],
            [b"klm", b"n"],
        ]
    )
    assert [len(batch_slice) for batch_slice in columns.iter_slices(rows[1:])] == [
        2,
        2,
        1,
    ]


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    assert (
        fingerprints.compare_fingerprints(
            create_local_frame(spark, [], PAIRS_SCHEMA), {"b": "other"}
        ).collect()
        == []
    )
    pairs_df = with_conflicting_columns(
        create_local_frame(spark, [(None, "one", "two")], PAIRS_SCHEMA),
        "chunks",
        "near_b",
        "near",
    )
    result_df = fingerprints.compare_fingerprints(
        pairs_df.union(pairs_df), {"b": "other"}
    )
    assert_only_output_columns_replaced(result_df, ["chunks", "near_b"], ["near"])
    assert result_df.collect() == [result_df.first()] * 2
