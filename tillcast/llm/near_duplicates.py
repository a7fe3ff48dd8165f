"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Deduplicate documents by shingle set, so exact duplicates add no further cost.
2. Index each set under every (coordinate, value) pair of its signature and compute posting list lengths.
3. Apply prefix filtering: two signatures that collide in ``needed`` of n coordinates must share one of their
   n - ``needed`` + 1 shortest posting lists. Only those lists generate candidates. Long lists, caused by
   common phrases, are skipped, and their collisions are counted by comparing the signatures directly.
4. Cluster the pairs that reach the match threshold. Fetch each cluster's texts once and verify those pairs
   against their full shingle sets. The verified edges define the connected components.

No step materializes all pairs in a group; see :func:`tillcast.llm.linking.link_within_groups`.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillcast.llm.columns import map_values, sanitise_text, with_struct_fields
from tillcast.llm.linking import connected_components, link_within_groups
from tillcast.operators.partitioning import join_dimension
from tillcast.sources.warehouse import materialize

# Capacity of one block of a posting list or cluster, in documents or in shingles.
DOCS_PER_BLOCK = 500
SHINGLES_PER_BLOCK = 1_000_000

# Maximum size, in 64-bit words, of the bitmap that filters out most texts before the shuffle.
BITMAP_WORDS = 2**18

_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Shingling, similarity and signature parameters for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with A-Z lower-cased. A shingle is ``shingle_words``
    consecutive words, or all of the words if there are fewer. Shingles are compared as 64-bit hashes. The
    false negative rate is below ``miss_rate`` for pairs at exactly the Jaccard ``similarity`` threshold,
    and far lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1 or self.needed < 1:
            raise ValueError(
                "Shingles need a word, and the signature enough coordinates for the similarity"
            )

    @property
    def needed(self) -> int:
        """The match threshold: the highest required collision count that still satisfies ``miss_rate``."""
        n, p = self.coordinates, self.similarity
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted hashes of the distinct shingles."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingle_size = min(self.shingle_words, len(words))
        hashes = words[: len(words) - shingle_size + 1]
        for offset in range(1, shingle_size):
            hashes = (hashes ^ hashes >> 29) * 0x9E3779B97F4A7C15 + words[
                offset : offset + len(hashes)
            ]
        hashes = np.sort(hashes)
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def signer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes a set's signature: the low 32 bits of its minimum per permutation."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.coordinates, dtype=np.uint64
            )
            | 1
        )

        def compute_signature(shingles: np.ndarray) -> np.ndarray:
            min_hashes = np.full(len(multipliers), 2**64 - 1, np.uint64)
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                batch = shingles[start : start + _SHINGLES_PER_BATCH, None]
                min_hashes = np.minimum(min_hashes, (batch * multipliers).min(axis=0))
            return min_hashes.astype(np.int32)

        return compute_signature

    def collide(self, sketches: pa.Array) -> Callable:
        """Return a predicate that tests whether pairs reach the match threshold.

        A sketch holds the low byte of each signature value. It may overcount collisions, but never misses one.
        """
        values = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
            -1, self.coordinates
        )
        min_collisions = self.needed
        return (
            lambda left, right: (values[left] == values[right]).sum(
                axis=1, dtype=np.uint16
            )
            >= min_collisions
        )

    def confirm(self, payloads: pa.Array) -> Callable:
        """Return a predicate that checks both the match threshold and the exact Jaccard similarity of pairs."""
        is_candidate = self.collide(payloads.field("sketch"))
        shingle_sets = [self.shingles(text.as_py()) for text in payloads.field("text")]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        numerator, denominator = (
            Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()
        )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
            is_match = (denominator * smaller >= numerator * larger) & is_candidate(
                left, right
            )
            for pair in np.flatnonzero(is_match).tolist():
                left_set = shingle_sets[left[pair]]
                right_set = shingle_sets[right[pair]]
                overlap = np.count_nonzero(
                    left_set.take(left_set.searchsorted(right_set), mode="clip")
                    == right_set
                )
                is_match[pair] = denominator * overlap >= numerator * (
                    len(left_set) + len(right_set) - overlap
                )
            return is_match

        return is_similar


def find_duplicate_groups(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per integer ``key``, with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key in a connected component of near duplicates, and ``kept`` flags
    that document. Texts are compared in full. Null texts and texts without words have no shingles and never
    match. Rows with a null key are dropped. Duplicate keys are treated as one document, using the text with
    the lowest hash. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        col(key).cast("long").alias("id"),
        sanitise_text(text).cast("binary").alias("text"),
    )
    texts = texts.filter("id IS NOT NULL").withColumn("version", xxhash64("text"))
    signatures = materialize(_compute_signatures(texts, minhash), "signatures")
    min_version = min_by(struct("version", "digest", "n_shingles"), "version")
    documents = materialize(
        signatures.groupBy("id").agg(min_version.alias("own")).select("id", "own.*"),
        "documents",
    )
    representative = min_by(struct("id", "version", "n_shingles"), "id")
    distinct_sets = (
        documents.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(representative.alias("first"))
    )
    distinct_sets = materialize(
        distinct_sets.select("digest", "first.*"), "distinct_sets"
    )

    set_signatures = signatures.join(
        distinct_sets, ["id", "version"], "left_semi"
    ).dropDuplicates(["id", "version"])
    prefixes = materialize(_compute_prefixes(set_signatures, minhash), "prefixes")
    clusters = connected_components(
        link_within_groups(_prefix_postings(prefixes), minhash.collide)
    )
    candidates = clusters.join(distinct_sets, "id").join(
        prefixes.select("id", "sketch"), "id"
    )
    members = _with_texts(materialize(candidates, "candidates"), texts)
    components = connected_components(link_within_groups(members, minhash.confirm))

    labels = distinct_sets.join(components, "id", "left").select(
        "digest", coalesce("component", "id").alias("component")
    )
    component = coalesce("component", "id")
    return join_dimension(
        documents, materialize(labels, "components"), "digest", "left"
    ).select(
        col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key, unchanged, from each group found by :func:`find_duplicate_groups`.

    Rows that share a retained key are deduplicated. Rows with a null key cannot be compared and are all kept.
    """
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    representatives = find_duplicate_groups(texts, minhash, "id").filter("kept")
    text_hash = xxhash64(sanitise_text(text)).alias("version")
    rows = docs.select(struct("*").alias("row"), col(key).alias("id"), text_hash)
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("version"))
    deduplicated = (
        rows.join(representatives, "id", "left_semi")
        .withColumn("number", row_number)
        .filter("number = 1")
    )
    return deduplicated.select("row.*").union(docs.filter(col(key).isNull()))


def _compute_signatures(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    compute_signature = minhash.signer()

    def fingerprint_text(text: bytes) -> tuple:
        shingles = minhash.shingles(text)
        signature = compute_signature(shingles)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            signature,
            signature.astype(np.uint8).tobytes(),
        )

    schema = "n_shingles long, digest binary, signature array<int>, sketch binary"
    return with_struct_fields(
        texts, map_values(fingerprint_text, schema, col("text"))
    ).drop("text")


def _compute_prefixes(signatures: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return each set's ``id``, ``sketch`` and ``prefix`` (its shortest posting lists, with singletons dropped)."""
    posting_key = shiftleft(col("col").cast("long"), 16) + col("pos")
    postings = signatures.select("id", posexplode("signature")).select(
        "id", posting_key.alias("list")
    )
    lengths = (
        postings.groupBy("list").agg(count("*").alias("length")).filter("length > 1")
    )
    return (
        postings.join(materialize(lengths, "list_lengths"), "list")
        .repartition("id")
        .groupBy("id")
        .agg(collect_list(struct("length", "list")).alias("shared"))
        .filter(size("shared") >= minhash.needed)
        .select(
            "id",
            F.slice(sort_array("shared"), 1, size("shared") - minhash.needed + 1).alias(
                "prefix"
            ),
        )
        .join(signatures.select("id", "sketch"), "id")
    )


def _prefix_postings(prefixes: DataFrame) -> DataFrame:
    return prefixes.select("id", "sketch", inline("prefix")).select(
        col("list").alias("group"),
        "id",
        col("sketch").alias("payload"),
        lit(1 / DOCS_PER_BLOCK).alias("load"),
        ceil(col("length") / DOCS_PER_BLOCK).alias("blocks"),
    )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the cluster members, each with its sketch and full text as the payload."""
    load = greatest(lit(1 / DOCS_PER_BLOCK), col("n_shingles") / SHINGLES_PER_BLOCK)
    sizes = materialize(
        candidates.groupBy("component").agg(ceil(F.sum(load)).alias("blocks")),
        "cluster_sizes",
    )
    word = pmod(xxhash64("id"), lit(BITMAP_WORDS))
    bit = expr("shiftleft(1L, pmod(hash(id), 64))")
    bitmap = candidates.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    in_bitmap = (word == col("word")) & (col("bits").bitwiseAND(bit) != 0)
    members = (
        candidates.join(sizes, "component")
        .join(texts.join(broadcast(bitmap), in_bitmap, "left_semi"), ["id", "version"])
        .dropDuplicates(["id", "version"])
        .select(
            col("component").alias("group"),
            "id",
            struct("sketch", "text").alias("payload"),
            load.alias("load"),
            "blocks",
        )
    )
    return materialize(members, "cluster_members")
