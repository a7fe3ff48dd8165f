"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Each text is pre-tokenized into pieces, and the bytes of each piece are merged pairwise. A segment tree
over the ranks of adjacent pairs holds the leftmost lowest-rank pair at its root. A merge updates three
leaves, so a piece of n bytes costs O(n log n). Each task deduplicates the pieces in an Arrow slice and
vectorises the merges across them, with one tree per piece. No shuffle is required.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce
from tokenizers import NormalizedString, Regex

from tillcast.llm.columns import map_slices, sanitise_text, with_struct_fields

# A piece is one of these contractions, or a run of letters, digits, whitespace or other characters.
CONTRACTION_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d")
CHARACTER_CLASSES = (r"\s", r"\p{L}", r"\p{N}")

_WHITE_SPACE = 1
_EMPTY = -1
_NO_MERGE = 2**62
_SLOTS_PER_BATCH = 2**16


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer. Their size depends only on the tokenizer file."""

    token_bytes: pa.Array
    byte_tokens: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_by_rank: np.ndarray
    special_tokens: dict[str, int]
    character_kinds: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizer.json``. Raise ``ValueError`` if it requires more than plain byte-level BPE."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")
    token_to_id = tokenizer["model"]["vocab"]
    byte_to_char = _bytes_to_unicode()
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in tokenizer["model"]["merges"]
    ]
    special_tokens = {
        token["content"]: token["id"] for token in tokenizer["added_tokens"]
    }
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
    id_to_bytes = {token_id: text.encode() for text, token_id in special_tokens.items()}
    id_to_bytes |= {
        i: bytes(map(char_to_byte.get, token))
        for token, i in token_to_id.items()
        if token not in special_tokens
    }
    keys = np.array(
        [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
        + [_NO_MERGE]
    )
    ranks = np.argsort(keys)
    return Vocabulary(
        token_bytes=pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        ),
        byte_tokens=np.array([token_to_id[char] for char in byte_to_char]),
        pair_keys=keys[ranks],
        pair_ranks=ranks,
        merged_by_rank=np.array([token_to_id[left + right] for left, right in merges]),
        special_tokens=special_tokens,
        character_kinds=_build_character_class_table(),
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text, without truncation, into a ``token_ids`` column.

    Null or empty text yields no tokens. Special-token strings are encoded as their special ids. Rows are
    encoded independently, so duplicates are preserved and empty input gives empty output.
    """

    def bpe_encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, vocabulary)

    return docs.withColumn(
        "token_ids", map_slices(bpe_encode, "array<int>", sanitise_text(text_col))
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids, including special tokens, into a ``decoded`` column.

    A null array decodes to an empty string. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD.
    """

    def bpe_decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, vocabulary)

    valid_ids = F.filter(
        token_ids_col,
        lambda token_id: token_id.between(0, len(vocabulary.token_bytes) - 1),
    )
    return docs.withColumn(
        "decoded", map_slices(bpe_decode, "string", coalesce(valid_ids, array()))
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one Python worker per task instead of two."""

    def bpe_encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, _decode(ids, vocabulary)], ["token_ids", "decoded"]
        )

    round_trip = map_slices(
        bpe_encode_and_decode,
        "token_ids array<int>, decoded string",
        sanitise_text(text_col),
    )
    return with_struct_fields(docs, round_trip)


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    pieces = _pre_tokenize(texts.to_pylist(), vocabulary)
    dict_encoded = pieces.values.dictionary_encode()
    tokens = _encode_pieces(dict_encoded.dictionary, vocabulary).take(
        dict_encoded.indices
    )
    return pa.ListArray.from_arrays(tokens.offsets.take(pieces.offsets), tokens.values)


def _decode(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    offsets = pc.subtract(ids.offsets, ids.offsets[0])
    token_bytes = pa.ListArray.from_arrays(
        offsets, vocabulary.token_bytes.take(ids.flatten())
    )
    texts = [
        data.decode(errors="replace")
        for data in pc.binary_join(token_bytes, b"").to_pylist()
    ]
    return pa.array(texts, pa.string())


def _pre_tokenize(texts: list[str], vocabulary: Vocabulary) -> pa.Array:
    """Split each text into pieces. Each special token is its own piece, and no piece crosses its boundaries."""
    joined_text = "".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(vocabulary.special_tokens, reverse=True)))
        or "(?!)"
    )
    special_spans = [
        offset + match.span()
        for text, offset in zip(texts, offsets)
        for match in special_pattern.finditer(text)
    ]
    is_boundary = np.zeros(len(joined_text) + 1, bool)
    is_boundary[np.concatenate([offsets, *special_spans])] = True

    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
    char_classes = vocabulary.character_kinds.take(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next piece.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE_SPACE) & is_start[1:-1] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace], is_start[last_whitespace + 1] = True, code_points[
        last_whitespace
    ] != ord(" ")
    for start, end in (
        match.span() for match in CONTRACTION_PATTERN.finditer(joined_text)
    ):
        if is_start[start] and not is_boundary[start + 1 : end].any():
            is_start[start + 1], is_start[end] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False

    data = np.frombuffer(joined_text.encode() + b" ", np.uint8)
    char_offsets = np.flatnonzero(is_start)
    byte_offsets = np.flatnonzero(data >> 6 != 2)[char_offsets].astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(char_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        char_offsets.searchsorted(offsets).astype(np.int32), pieces
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each piece as token ids. Pieces are bucketed by length into padded matrices, one row per piece."""
    offsets = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1)
    tokens = vocabulary.byte_tokens[
        np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
    ]
    lengths = np.diff(offsets)
    is_special = pc.is_in(
        pieces, pa.array(vocabulary.special_tokens.keys(), pa.string())
    )
    for piece_index in np.flatnonzero(is_special):
        tokens[offsets[piece_index] : offsets[piece_index + 1]] = _EMPTY
        tokens[offsets[piece_index]] = vocabulary.special_tokens[
            pieces[piece_index].as_py()
        ]
    widths = 2 ** np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths).tolist():
        bucket = np.flatnonzero(widths == width)
        batch_size = max(1, _SLOTS_PER_BATCH // width)
        for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            is_filled = np.arange(width) < lengths[rows, None]
            positions = (offsets[rows, None] + np.arange(width))[is_filled]
            matrix = np.full(is_filled.shape, _EMPTY)
            matrix[is_filled] = tokens[positions]
            _apply_merges(matrix.reshape(-1), width, vocabulary)
            tokens[positions] = matrix[is_filled]
    token_positions = np.flatnonzero(tokens != _EMPTY)
    return pa.ListArray.from_arrays(
        token_positions.searchsorted(offsets).astype(np.int32),
        tokens[token_positions].astype(np.int32),
    )


def _apply_merges(tokens: np.ndarray, width: int, vocabulary: Vocabulary) -> None:
    """Apply all merges in place to rows of ``width`` slots. The last slot of each row is always empty.

    Each row has a segment tree: node 1 is the root, node i has children 2i and 2i + 1, and the leaves
    start at node ``width``. A leaf packs a pair's rank into its high bits and its starting slot into its
    low bits, so the minimum is the leftmost pair with the lowest rank.
    """
    slots = np.arange(len(tokens))
    next_slot = np.minimum(slots + 1, len(tokens) - 1)
    prev_slot = slots - (slots % width > 0)
    levels = np.arange(width.bit_length())[:, None]

    def compute_leaves(positions: np.ndarray) -> np.ndarray:
        keys = tokens[positions] << 32 | tokens[next_slot[positions]]
        indices = vocabulary.pair_keys.searchsorted(keys)
        return np.where(
            vocabulary.pair_keys[indices] == keys,
            vocabulary.pair_ranks[indices] << 32 | positions,
            _NO_MERGE,
        )

    def update_trees(
        tree_offsets: np.ndarray, positions: np.ndarray, values: np.ndarray | int
    ) -> None:
        path = (positions & (width - 1) | width) >> levels
        minima = np.empty_like(path)
        minima[0], minima[1:] = values, nodes[tree_offsets + (path[:-1] ^ 1)]
        nodes[tree_offsets + path] = np.minimum.accumulate(minima)

    trees = np.empty((len(tokens) // width, 2 * width), np.int64)
    trees[:, width:] = compute_leaves(slots).reshape(-1, width)
    for level_start in (width >> levels[1:, 0]).tolist():
        children = trees[:, 2 * level_start : 4 * level_start]
        trees[:, level_start : 2 * level_start] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    nodes, tree_offsets = trees.reshape(-1), np.arange(0, trees.size, 2 * width)
    while len(tree_offsets := tree_offsets[nodes[tree_offsets + 1] < _NO_MERGE]):
        roots = nodes[tree_offsets + 1]
        left = roots & 0xFFFFFFFF
        right, previous = next_slot[left], prev_slot[left]
        tokens[left], tokens[right] = vocabulary.merged_by_rank[roots >> 32], _EMPTY
        next_slot[left] = next_slot[right]
        prev_slot[next_slot[left]] = left
        update_trees(tree_offsets, right, _NO_MERGE)
        update_trees(tree_offsets, left, compute_leaves(left))
        update_trees(tree_offsets, previous, compute_leaves(previous))


@functools.cache
def _build_character_class_table() -> np.ndarray:
    """Map each code point to its 1-based index in ``CHARACTER_CLASSES``, or 0 if no class matches.

    Regex engines support different Unicode versions, so this uses the same engine that the
    ``tokenizers`` library uses for pre-tokenization.
    """
    class_table = np.zeros(sys.maxunicode + 1, np.uint8)
    for block in np.split(np.arange(len(class_table)), 64):
        characters = "".join(map(chr, block.tolist())).encode(errors="ignore").decode()
        for class_id, char_class in enumerate(CHARACTER_CLASSES, 1):
            for run in NormalizedString(characters).split(
                Regex(f"[^{char_class}]+"), "removed"
            ):
                class_table[list(map(ord, run.normalized))] = class_id
    return class_table


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a code point from U+0100 up."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in tokenizer["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
