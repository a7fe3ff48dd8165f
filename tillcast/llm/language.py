"""Language identification with hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram is encoded by rotating its letter vectors
by position and multiplying them (binding). A text vector is the sum of its n-gram vectors (bundling), and
a language prototype is the sum of its text vectors. Prediction picks the prototype with the highest cosine
similarity. All sums are integers, so results do not depend on partitioning.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    posexplode,
    sort_array,
    struct,
)

from tillcast.llm.columns import (
    map_slices,
    iter_slices,
    sanitise_text,
    with_struct_fields,
)

UNDETERMINED = "und"

# Below this n-gram count, even a typical text cannot reach a high cosine similarity.
SHORT_TEXT_NGRAMS = 50

# Bound the size of intermediate matrices regardless of text length, text count and alphabet size.
_CHARS_PER_BATCH = 2**19
_TEXTS_PER_BATCH = 128
_NGRAMS_PER_BATCH = 512
_LETTER_CACHE_SIZE = 8192


@dataclass(frozen=True)
class EncodingConfig:
    """Parameters for encoding texts as vectors."""

    dimensions: int = 1024
    ngram: int = 3
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with one unit-length prototype for each of the sorted ``languages``."""

    encoding: EncodingConfig
    languages: Sequence[str]
    prototypes: np.ndarray


def fit(
    docs: DataFrame,
    language: str = "lang",
    text: str = "text",
    encoding: EncodingConfig = EncodingConfig(),
    max_languages: int = 2000,
) -> LanguageModel:
    """Fit one prototype per language, ignoring rows with a null language or no letters.

    Vectors are pre-aggregated within each task, so a dominant language does not cause skew. Only the
    prototypes are collected to the driver. Raises ``ValueError`` if there are more than ``max_languages``.
    """

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(encoding)
        for batch in batches:
            labels, sums = iter(batch["language"].to_pylist()), defaultdict(int)
            for texts in _iter_text_batches(batch["text"]):
                languages, group_ids = np.unique(
                    np.array([next(labels) for _ in texts], object), return_inverse=True
                )
                for label, vector in zip(languages, encoder.bundle(texts, group_ids)):
                    sums[label] += vector.astype(np.int64)
            yield pa.record_batch(
                {"language": list(sums), "vector": list(sums.values())}
            )

    totals = (
        docs.select(
            col(language).cast("string").alias("language"),
            sanitise_text(text).alias("text"),
        )
        .filter(col("language").isNotNull())
        .mapInArrow(sum_by_language, "language string, vector array<long>")
        .select("language", posexplode("vector"))
        .groupBy("language", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("language")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("vector"))
        .filter(exists("vector", lambda total: total != 0))
        .orderBy("language")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(totals) > max_languages:
        raise ValueError(
            f"The column {language} names more than {max_languages} languages"
        )
    sums = (
        totals["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, encoding.dimensions)
    )
    return LanguageModel(
        encoding, totals["language"].to_pylist(), _l2_normalise(sums.astype(float))
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to its prototype, clipped to [0, 1]) and ``is_known``.

    ``is_known`` is false below ``min_score``, meaning the text matches none of the model's languages. The
    threshold is scaled down for very short texts. Null texts and texts without letters get ``und``, score 0
    and ``is_known`` false, as do all texts if the model is empty. Ties resolve to the first language in order.
    Each row is scored independently on its full text. Duplicates are preserved; empty input gives empty output.
    """
    encoder = Encoder(model.encoding)

    def predict(doc_text: str, vector: np.ndarray) -> tuple[str, float, bool]:
        if not model.languages or not any(map(str.isalpha, doc_text)):
            return UNDETERMINED, 0.0, False
        similarities = model.prototypes @ _l2_normalise(vector)
        approx_ngrams = vector @ vector / len(vector)
        score = min(max(similarities.max(), 0.0), 1.0)
        threshold = min_score * min(1, approx_ngrams / SHORT_TEXT_NGRAMS) ** 0.5
        return model.languages[similarities.argmax()], score, score >= threshold

    def predict_batch(column: pa.Array) -> pa.Array:
        results = []
        for texts in _iter_text_batches(column):
            results += map(predict, texts, encoder.bundle(texts, np.arange(len(texts))))
        return pa.array(
            results,
            pa.struct(
                {
                    "lang_pred": pa.string(),
                    "score": pa.float64(),
                    "is_known": pa.bool_(),
                }
            ),
        )

    schema = "lang_pred string, score double, is_known boolean"
    return with_struct_fields(
        docs, map_slices(predict_batch, schema, sanitise_text(text))
    )


class Encoder:
    """Encodes texts as vectors, ignoring case and collapsing each run of non-letters to one space."""

    def __init__(self, encoding: EncodingConfig) -> None:
        self._encoding = encoding
        self._letters: dict[int, np.ndarray] = {}

    def letter_vector(self, code_point: int) -> np.ndarray:
        if code_point not in self._letters:
            if len(self._letters) >= _LETTER_CACHE_SIZE:
                self._letters.clear()
            rng = np.random.default_rng([self._encoding.seed, code_point])
            self._letters[code_point] = (
                2 * rng.integers(2, size=self._encoding.dimensions, dtype=np.int8) - 1
            )
        return self._letters[code_point]

    def bundle(self, texts: Sequence[str], group_ids: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors by group; ``group_ids`` holds the zero-based group of each text.

        N-grams are deduplicated within each text so that a repeated word cannot dominate the vector.
        """
        alphabet, ngrams, text_ids, ngram_ids = self._distinct_ngrams(texts)
        letter_vectors = np.array(
            [self.letter_vector(code_point) for code_point in alphabet]
        )
        rotated = [
            np.roll(letter_vectors, shift, axis=1)
            for shift in reversed(range(self._encoding.ngram))
        ]
        sums = np.zeros((group_ids.max() + 1, self._encoding.dimensions))
        for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
            batch = ngrams[start : start + _NGRAMS_PER_BATCH]
            ngram_vectors = rotated[0][batch[:, 0]]
            for offset in range(1, len(rotated)):
                ngram_vectors *= rotated[offset][batch[:, offset]]
            occurrences = slice(*ngram_ids.searchsorted([start, start + len(batch)]))
            flat_indices = (
                group_ids[text_ids[occurrences]] * len(batch)
                + ngram_ids[occurrences]
                - start
            )
            counts = np.bincount(
                flat_indices, minlength=len(sums) * len(batch)
            ).reshape(len(sums), -1)
            sums += counts.astype(np.float32) @ ngram_vectors.astype(np.float32)
        return sums

    def _distinct_ngrams(
        self, texts: Sequence[str]
    ) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
        """Extract the distinct n-grams of each text.

        Returns the alphabet, the n-grams as rows of alphabet indices, and parallel arrays with the text
        index and n-gram index of each occurrence, sorted by n-gram.
        """
        padded = [f" {text.lower()} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        is_used = np.zeros(code_points.max() + 1, bool)
        is_used[code_points] = True
        alphabet = [
            32,
            *(
                p
                for p in np.flatnonzero(is_used).tolist()
                if unicodedata.category(chr(p))[0] in "LM"
            ),
        ]
        lookup = np.zeros(len(is_used), np.int32)
        lookup[alphabet] = np.arange(len(alphabet))
        ends = np.cumsum([len(text) for text in padded])
        letters, text_ids = lookup[code_points], np.repeat(
            np.arange(len(texts), dtype=np.int16), np.diff(ends, prepend=0)
        )
        keep_mask = np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))
        keep_mask[ends[:-1]] = True
        letters, text_ids = letters[keep_mask], text_ids[keep_mask]

        n = self._encoding.ngram
        unique_keys = np.zeros(0, np.int64)
        shape = (len(alphabet),) * n + (len(texts),)
        for start in range(0, len(letters) - n + 1, _CHARS_PER_BATCH):
            end = min(start + _CHARS_PER_BATCH, len(letters) - n + 1)
            columns = [letters[start + offset : end + offset] for offset in range(n)]
            keys = np.ravel_multi_index([*columns, text_ids[start:end]], shape)
            unique_keys = np.sort(
                np.append(
                    unique_keys,
                    keys[text_ids[start:end] == text_ids[start + n - 1 : end + n - 1]],
                )
            )
            unique_keys = unique_keys[np.diff(unique_keys, prepend=-1) > 0]
        keys, text_ids = np.divmod(unique_keys, len(texts))
        is_new = np.diff(keys, prepend=-1) > 0
        return (
            alphabet,
            np.column_stack(np.unravel_index(keys[is_new], shape[:-1])),
            text_ids,
            is_new.cumsum() - 1,
        )


def _iter_text_batches(column: pa.Array) -> Iterator[list[str]]:
    for chunk in iter_slices(column):
        for start in range(0, len(chunk), _TEXTS_PER_BATCH):
            yield chunk[start : start + _TEXTS_PER_BATCH].to_pylist()


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)
