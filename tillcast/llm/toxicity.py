"""Toxicity classification with multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. A logistic model scores each sentence
from its terms (words and their stems), and noisy-OR combines the scores:
P(document) = 1 - (1 - leak) prod(1 - P(sentence)). The model is trained end to end, so it needs only
document-level labels but still identifies toxic sentences. A sentence with no known terms scores 0, and
the leak accounts for toxicity that no term explains, so length alone never makes a document toxic.

Some terms are toxic in any context. Others also have benign uses that occur occasionally in any long
text. Each term therefore has a second weight, which is scaled by its density in the document.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode_outer,
    lit,
    log,
    posexplode_outer,
    when,
)

from tillcast.llm.columns import (
    map_slices,
    map_values,
    sanitise_text,
    with_struct_fields,
)
from tillcast.llm.examples import sample_labelled_docs
from tillcast.session import checkpoint_frame

SENTENCE_PATTERN = re.compile(r"[^\s.!?。！？][^\n.!?。！？]*[.!?。！？]*")
WORD_PATTERN = re.compile(r"\w+")
STEM_LENGTHS = range(3, 9)

_SPAN_ARROW_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
_PREDICTION_ARROW_TYPE = pa.struct(
    {"score": pa.float64(), "offending": pa.list_(_SPAN_ARROW_TYPE)}
)

# A bag lists the sentences in a document that contain at least one known term.
_OCCURRENCE_ARROW_TYPE = pa.struct({"term": pa.int32(), "density": pa.float64()})
_BAG_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "uses": pa.list_(_OCCURRENCE_ARROW_TYPE),
        }
    )
)
_BAG_SCHEMA = "array<struct<start: int, end: int, uses: array<struct<term: int, density: double>>>>"

# Total term weight at which a sentence has a 50% probability of being toxic.
EVEN_ODDS_WEIGHT = 8.0

# A term that occurs once per this many words has a density of 0.5.
WORDS_AT_HALF_DENSITY = 200

_TRAINING_STEPS = 400

# Fraction of a toxic document's sentences masked at each training step. Without dropout, one toxic term
# would explain the label and co-occurring ones would never be learned. Masked sentences still contribute
# a little, so that the label is not attributed to benign words instead.
_DROPOUT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Model in which each term adds ``weight + density_weight * density`` to a sentence's log-odds.

    Terms are case-folded, stems end in ``*``, and unlisted terms have zero weight.
    """

    leak: float
    weights: Mapping[str, float]
    density_weights: Mapping[str, float] = field(default_factory=dict)


class _Instances(NamedTuple):
    """Flattened bags: a bag ID per sentence, and a sentence ID, term ID and density per term occurrence."""

    bag_of: np.ndarray
    sentence_of: np.ndarray
    term_of: np.ndarray
    densities: np.ndarray

    def evidence(self, weights: np.ndarray, density_weights: np.ndarray) -> np.ndarray:
        """Return the total term weight of each sentence."""
        occurrence_weights = (
            weights[self.term_of] + density_weights[self.term_of] * self.densities
        )
        return np.bincount(self.sentence_of, occurrence_weights, len(self.bag_of))


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    key_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 10_000,
    max_chars: int = 50_000_000,
    max_terms: int = 500,
    penalty: float = 0.03,
) -> ToxicityModel:
    """Fit on a sample of at most ``max_rows`` labelled documents and ``max_chars`` total characters.

    Spark selects the ``max_terms`` terms most associated with toxic documents, and only their positions are
    collected to the driver. Weights are non-negative, so benign words cannot offset toxic ones. The lasso
    ``penalty`` is higher for weakly associated terms and removes those that are not needed. With no toxic
    examples, the model scores every document 0.
    """
    sample_df = checkpoint_frame(
        sample_labelled_docs(docs_df, labels_df, label_col, max_rows, key_col, text_col)
    )
    sample_df = sample_df.where(F.length("text") <= max_chars)
    sizes_pdf = (
        sample_df.select("draw", F.length("text").alias("chars"), "label")
        .toPandas()
        .sort_values("draw")
    )
    sizes_pdf = sizes_pdf[sizes_pdf.chars.cumsum() <= max_chars]
    if not sizes_pdf.label.any():
        return ToxicityModel(0.0, {})
    sample_df = sample_df.where(col("draw") <= int(sizes_pdf.draw.max()))
    terms = _select_candidate_terms(
        sample_df, int(sizes_pdf.label.sum()), len(sizes_pdf), max_terms
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _build_bags(texts, terms)

    examples_df = sample_df.select(
        "draw", "label", map_slices(encode_batch, _BAG_SCHEMA, col("text")).alias("bag")
    )
    return _train(examples_df.toArrow().sort_by("draw"), terms, penalty)


def score(
    docs_df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.7,
    sentence_threshold: float = 0.5,
) -> DataFrame:
    """Score each text in full, adding ``score``, ``offending`` and ``predicted`` (1 if ``score`` >= ``threshold``).

    ``offending`` lists the ``start``, ``end`` (zero-based code point offsets, end exclusive) and ``score`` of
    sentences scoring at least ``sentence_threshold``. If a toxic document has none, it lists the
    highest-scoring ones instead. Null or empty text has no sentences and scores ``model.leak``. Rows are
    scored independently, so duplicates are preserved and empty input produces empty output.
    """
    terms = sorted({*model.weights, *model.density_weights})
    weights = [
        np.array([lookup.get(term, 0.0) for term in terms])
        for lookup in (model.weights, model.density_weights)
    ]

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = _build_bags(texts, terms)
        instances = _flatten_bags(bags)
        bag_ids = instances.bag_of
        hazards = _hazards(instances.evidence(*weights))
        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(bags))
        doc_scores = 1 - (1 - model.leak) * np.exp(
            -np.bincount(bag_ids, hazards, len(bags))
        )
        np.maximum.at(max_scores, bag_ids, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold,
            np.minimum(max_scores, sentence_threshold),
            sentence_threshold,
        )
        is_offending = sentence_scores >= cutoffs[bag_ids]
        starts, ends, _ = bags.flatten().filter(is_offending).flatten()
        spans = pa.StructArray.from_arrays(
            [starts, ends, sentence_scores[is_offending]], fields=list(_SPAN_ARROW_TYPE)
        )
        offsets = (
            bag_ids[is_offending]
            .searchsorted(np.arange(len(bags) + 1))
            .astype(np.int32)
        )
        return pa.StructArray.from_arrays(
            [doc_scores, pa.ListArray.from_arrays(offsets, spans)],
            fields=list(_PREDICTION_ARROW_TYPE),
        )

    result_schema = (
        "score double, offending array<struct<start: int, end: int, score: double>>"
    )
    scored_df = with_struct_fields(
        docs_df, map_slices(score_batch, result_schema, sanitise_text(text_col))
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _hazards(evidence: np.ndarray) -> np.ndarray:
    """Return -log(1 - P(sentence)), which is additive under noisy-OR."""
    return np.logaddexp(0, evidence - EVEN_ODDS_WEIGHT) - np.logaddexp(
        0, -EVEN_ODDS_WEIGHT
    )


def _tokenize(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.casefold())


def _expand_terms(word: str) -> list[str]:
    return [
        word,
        *[word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)],
    ]


def _count_terms(
    word_counts: Counter[str], get_terms: Callable[[str], Iterable[Hashable]]
) -> dict:
    term_counts: dict = {}
    for word, count in word_counts.items():
        for term in get_terms(word):
            term_counts[term] = term_counts.get(term, 0) + count
    return term_counts


def _select_candidate_terms(
    sample_df: DataFrame, num_toxic: int, num_docs: int, max_terms: int
) -> dict[str, float]:
    """Select terms at least twice as likely to be present, or frequent, in toxic documents as in clean ones.

    Return each term's log-likelihood ratio. A term is frequent in a document if it repeats and has high density.
    """

    def extract_present_and_frequent_terms(text: str) -> list[list[str]]:
        word_counts = Counter(_tokenize(text))
        term_counts = _count_terms(word_counts, _expand_terms)
        min_count = max(2, word_counts.total() / WORDS_AT_HALF_DENSITY)
        return [
            list(term_counts),
            [term for term, count in term_counts.items() if count >= min_count],
        ]

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    toxic_freq = col("toxic")
    doc_freq = col("seen")
    split_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, num_docs - doc_freq
    )
    term_groups = posexplode_outer(
        map_values(
            extract_present_and_frequent_terms, "array<array<string>>", col("text")
        )
    )
    top_terms_df = (
        sample_df.select(term_groups.alias("manner", "terms"), "label")
        .select("manner", explode_outer("terms").alias("term"), "label")
        .groupBy("term", "manner")
        .agg(F.sum("label").alias("toxic"), F.count("term").alias("seen"))
        .where(
            (doc_freq >= 2)
            & (toxic_freq >= 2)
            & (
                toxic_freq * (num_docs - num_toxic)
                >= 2 * (doc_freq - toxic_freq) * num_toxic
            )
        )
        .groupBy("term")
        .agg(
            F.max(
                split_log_likelihood - log_likelihood(lit(num_toxic), lit(num_docs))
            ).alias("ratio")
        )
        .where("ratio > 1e-6")
        .orderBy(desc("ratio"), "term")
        .limit(max_terms)
    )
    return dict(top_terms_df.collect())


def _build_bags(texts: pa.Array, terms: Iterable[str]) -> pa.Array:
    """Build a bag of sentences for each text, encoding each term by its index in ``terms``."""
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}
    prefixes = {term[: STEM_LENGTHS.start] for term in term_to_id}

    @functools.cache
    def get_term_ids(word: str) -> tuple[int, ...]:
        if word[: STEM_LENGTHS.start] not in prefixes:
            return ()
        return tuple(
            term_to_id[term] for term in _expand_terms(word) if term in term_to_id
        )

    def build_bag(text: str) -> list[tuple]:
        word_counts = Counter(_tokenize(text))
        term_counts = _count_terms(word_counts, get_term_ids)
        half_density_count = word_counts.total() / WORDS_AT_HALF_DENSITY
        features = {
            term_id: (term_id, count / (count + half_density_count))
            for term_id, count in term_counts.items()
        }
        return [
            (*sentence.span(), occurrences)
            for sentence in (SENTENCE_PATTERN.finditer(text) if features else ())
            if (
                occurrences := [
                    features[term_id]
                    for word in _tokenize(sentence[0])
                    for term_id in get_term_ids(word)
                ]
            )
        ]

    return pa.array([build_bag(text) for text in texts.to_pylist()], _BAG_ARROW_TYPE)


def _flatten_bags(bags: pa.Array) -> _Instances:
    occurrences = bags.flatten().field("uses")
    columns = (
        pc.list_parent_indices(bags),
        pc.list_parent_indices(occurrences),
        *occurrences.flatten().flatten(),
    )
    return _Instances(*(column.to_numpy() for column in columns))


def _train(
    examples: pa.Table, terms: dict[str, float], penalty: float
) -> ToxicityModel:
    """Fit the model by maximising the penalised likelihood of the labels with projected Adam."""
    instances = _flatten_bags(examples["bag"].combine_chunks())
    labels = examples["label"].to_numpy()
    bag_ids, sentence_ids, term_ids, densities = instances
    # A word and its stems often co-occur, so give the most specific term the lowest penalty.
    penalties = np.array(
        [(1 + term.endswith("*") / len(term)) / ratio for term, ratio in terms.items()]
    )
    penalties *= penalty * max(terms.values(), default=0)
    rng = np.random.default_rng(0)
    # Parameter layout: weights, density weights, then the leak (the evidence of an implicit sentence in every document).
    params = np.repeat(
        [EVEN_ODDS_WEIGHT / 4, 0, EVEN_ODDS_WEIGHT / 4], [len(terms), len(terms), 1]
    )
    first_moment, second_moment = 0, 0
    for step in range(_TRAINING_STEPS):
        keep_mask = rng.random(len(bag_ids)) >= _DROPOUT * labels[bag_ids]
        evidence = np.append(instances.evidence(*np.split(params[:-1], 2)), params[-1])
        hazards = _hazards(evidence)
        hazard_derivatives = 1 / (1 + np.exp(EVEN_ODDS_WEIGHT - evidence))
        doc_hazards = (
            np.bincount(bag_ids, keep_mask * hazards[:-1], len(labels)) + hazards[-1]
        )
        dropped_hazards = np.bincount(bag_ids, ~keep_mask * hazards[:-1], len(labels))
        doc_hazards += _DROPOUT * np.minimum(dropped_hazards, 1)
        doc_grads = np.where(labels, -1 / np.expm1(np.clip(doc_hazards, 1e-6, 50)), 1)
        occurrence_grads = (keep_mask * doc_grads[bag_ids] * hazard_derivatives[:-1])[
            sentence_ids
        ]
        weight_grads = [
            np.bincount(term_ids, occurrence_grads * factor, len(terms)) + penalties
            for factor in (1, densities)
        ]
        gradient = np.append(
            weight_grads, (doc_grads.sum() + 1) * hazard_derivatives[-1]
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params = np.maximum(
            params
            - 0.4
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-3),
            0,
        )
    weights, density_weights = (
        {term: weight for term, weight in zip(terms, group.tolist()) if weight > 0}
        for group in np.split(params[:-1], 2)
    )
    return ToxicityModel(
        float(-np.expm1(-_hazards(params[-1]))), weights, density_weights
    )
