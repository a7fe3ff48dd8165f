"""Document quality scoring with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics of labelled documents. The path to each node becomes a
rule, such as ``upper_share <= 0.3 AND distinct_word_share > 0.2``. Lasso logistic regression selects a
small subset of the rules. Features and rules are column expressions, so scoring is one scan with no Python UDFs.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    exp,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillcast.functions.reuse import let, evaluate_once
from tillcast.llm.columns import (
    WORD_PATTERN,
    unique_column_name,
    sanitise_text,
    with_struct_fields,
)
from tillcast.llm.examples import sample_labelled_docs

# Regex character classes whose share of the text is used as a feature.
CHARACTER_CLASSES = {
    "upper_share": r"\p{Lu}",
    "digit_share": r"\p{N}",
    "symbol_share": r"\p{S}#%&*@_\\",
    "exclamation_share": r"!?",
    "full_stop_share": r".。",
}

_LEARNING_RATE = 0.1
_LASSO_STEPS = 1000

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Model in which the log-odds of label 1 are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        rules = [
            f"{weight:+.3f} if {' AND '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def text_statistics(text_col: str) -> Column:
    """Compute features over the full text as a struct of doubles. All are 0 for null or empty text."""

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def compute_features(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        num_chars = parsed["chars"]
        stripped_text = parsed["marks"]
        consecutive_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
        features = {
            "words": size(words).cast("double"),
            "chars_per_word": safe_ratio(num_chars, size(words)),
            "words_per_line": safe_ratio(size(words), size(lines)),
            "distinct_word_share": safe_ratio(size(array_distinct(words)), size(words)),
            "distinct_line_share": safe_ratio(size(array_distinct(lines)), size(lines)),
            "echoed_word_share": safe_ratio(size(consecutive_repeats), size(words)),
        }
        for name, char_class in CHARACTER_CLASSES.items():
            features[name] = safe_ratio(
                length(regexp_replace(stripped_text, f"[^{char_class}]+", "")),
                num_chars,
            )
        return struct(*(value.alias(name) for name, value in features.items()))

    text = sanitise_text(text_col)
    parsed = struct(
        transform(
            regexp_extract_all(text, lit(WORD_PATTERN), 0), lambda word: xxhash64(word)
        ).alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        length(text).alias("chars"),
        # Most characters are lower-case letters or spaces, so strip them before counting character classes.
        regexp_replace(text, r"[a-z \p{Ll}]+", "").alias("marks"),
    )
    return let(parsed, compute_features)


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    key_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 20_000,
    num_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 0.05,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit on a sample of at most ``max_rows`` labelled documents, collecting only their features to the driver.

    With n examples, the L1 penalty on rule weights is ``penalty`` / sqrt(n), relative to the mean log-loss.
    With no examples every text scores 0.5; with a single class, every text scores the smoothed class prior.
    """
    sample_df = sample_labelled_docs(
        docs_df, labels_df, label_col, max_rows, key_col, text_col
    )
    table = (
        with_struct_fields(sample_df, text_statistics("text"))
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    features = {
        name: table[name].to_numpy() for name in table.column_names if name != "draw"
    }
    labels = features.pop("label")
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    rules = list(
        dict.fromkeys(
            _generate_boosted_rules(
                features,
                labels,
                prior,
                num_trees,
                max_depth,
                np.random.default_rng(seed),
            )
        )
    )
    if not rules:
        return RuleEnsemble(prior, {})
    rule_matrix = np.column_stack([_evaluate_rule(rule, features) for rule in rules])
    intercept, *weights = _fit_lasso_logistic(
        rule_matrix, labels, penalty / math.sqrt(len(labels))
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def score(
    docs_df: DataFrame,
    model: RuleEnsemble,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score`` >= ``threshold``).

    Text is scored in full, and null is treated as empty. Rows are scored independently, so duplicates
    are preserved and empty input produces empty output.
    """
    features_col = unique_column_name(docs_df, "_statistics")
    terms = [
        when(_evaluate_rule(rule, col(features_col)), weight).otherwise(0.0)
        for rule, weight in model.weights.items()
    ]
    probability = 1 / (1 + exp(-_balanced_sum([lit(model.intercept), *terms])))
    scored_df = docs_df.select(
        "*", evaluate_once(text_statistics(text_col)).alias(features_col)
    ).withColumn("score", probability)
    return scored_df.withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    ).drop(features_col)


def _evaluate_rule(rule: Rule, features: Statistics | Column) -> np.ndarray | Column:
    """Evaluate a rule on NumPy arrays, or build the equivalent expression for a struct column."""
    predicates = [
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    ]
    return reduce(operator.and_, predicates)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced tree, since a long chain of additions is too deep for Spark's analyzer."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _generate_boosted_rules(
    features: Statistics,
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield gradient-boosted tree paths as rules. Each split considers a random third of the features."""
    log_odds = np.full(len(labels), prior)
    for _ in range(num_trees):
        probabilities = _sigmoid(log_odds)
        residuals, nodes = labels - probabilities, [((), np.arange(len(labels)))]
        for path, rows in nodes:
            names = rng.choice(
                list(features), math.ceil(len(features) / 3), replace=False
            ).tolist()
            splits = [
                (*_find_best_split(features[n][rows], residuals[rows]), n)
                for n in names
                if len(path) < max_depth
            ]
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain < 1e-9:
                hessian = (probabilities * (1 - probabilities))[rows].sum() + 1
                log_odds[rows] += _LEARNING_RATE * residuals[rows].sum() / hessian
                continue
            for is_above in (False, True):
                rule = (*path, Condition(name, is_above, threshold))
                nodes.append(
                    (rule, rows[(features[name][rows] > threshold) == is_above])
                )
                yield tuple(sorted(rule))


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the largest reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_sizes = np.flatnonzero(np.diff(values) > 0) + 1
    if not len(left_sizes):
        return 0.0, 0.0
    left_sums = np.cumsum(residuals[order] - residuals.mean())[left_sizes - 1]
    gains = left_sums**2 * len(values) / (left_sizes * (len(values) - left_sizes))
    split_index = left_sizes[gains.argmax()]
    return float(gains.max()), float(values[split_index - 1] + values[split_index]) / 2


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the intercept and rule weights by accelerated proximal gradient descent on deduplicated rows."""
    packed = np.packbits(np.column_stack([rule_matrix, labels > 0]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    sample_weights = (counts / counts.sum()).astype(np.float32)
    labels = labels[unique_indices].astype(np.float32)
    design = np.column_stack(
        [np.ones(len(unique_indices), np.float32), rule_matrix[unique_indices]]
    )
    means = np.append(np.float32(0), sample_weights @ design[:, 1:])
    design -= means
    step_size = 4 / np.linalg.eigvalsh((design.T * sample_weights) @ design)[-1]
    weights = lookahead = np.zeros(len(means), np.float32)
    for step in range(_LASSO_STEPS):
        new_weights = (
            lookahead
            - step_size
            * ((_sigmoid(design @ lookahead) - labels) * sample_weights)
            @ design
        )
        new_weights[1:] -= np.clip(
            new_weights[1:], -step_size * penalty, step_size * penalty
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return np.append(weights[0] - means @ weights, weights[1:])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
