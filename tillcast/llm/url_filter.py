"""Classify URLs with allow and block rules, falling back to a weighted vocabulary when no rule matches."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)

from tillcast.llm.columns import (
    lower_ascii,
    map_values,
    sanitise_text,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"

# Terms that are sufficient on their own to identify adult, gambling, drug-spam or piracy sites.
STRICT_TERMS = frozenset(
    "bdsm camgirl camgirls casino casinos cialis hentai keygen levitra milf porn porno pornos sportsbook "
    "viagra warez xxx".split()
)

# Terms that are common on such sites but also have benign uses, and the promotional terms that accompany them.
TOPIC_TERMS = (
    "ads adserver adult bet bets betting blackjack crack erotic escort escorts fetish gambling hookup "
    "jackpot lottery nude nudes payday pharmacy pills poker replica roulette sex sexy slots spam steroids "
    "torrent webcam"
).split()
BAIT_TERMS = "bonus buy cash cheap click farm free girls hot loans prize promo track tracker win x".split()

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule says {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms that block a URL: one strict term, or multiple distinct soft terms with total weight >= ``soft_limit``."""

    strict: Collection[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(TOPIC_TERMS, 2.0)
        | dict.fromkeys(BAIT_TERMS, 1.0)
    )
    soft_limit: float = 3.0


def extract_host(url_col: str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lower-cased; empty if absent."""
    return lower_ascii(regexp_extract(sanitise_text(url_col), _HOST_PATH_PATTERN, 1))


def extract_path(url_col: str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL is null or has no ``://``."""
    return regexp_extract(sanitise_text(url_col), _HOST_PATH_PATTERN, 2)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``strict_terms``, ``soft_terms``, ``soft_weight``, ``rule`` and ``verdict``.

    The longest matching rule takes precedence; ties go to the longer host, then to block rules. If no rule
    matches, ``rule`` is null and the vocabulary determines the verdict. An Aho-Corasick automaton matches terms
    case-insensitively across the full percent-decoded URL. Each term counts once and must be delimited by
    non-letters, so ``sex`` does not match ``essex``. A null or empty URL has no host, path or terms and is
    allowed. Rows are classified independently, so duplicates are preserved and empty input produces empty output.
    """
    matches = _match_vocabulary(sanitise_text(url_col), vocabulary)
    match_cols = [
        matches[name].alias(name)
        for name in ("strict_terms", "soft_terms", "soft_weight")
    ]
    parsed_df = with_struct_fields(
        pages_df,
        struct(
            extract_host(url_col).alias("host"),
            extract_path(url_col).alias("path"),
            *match_cols,
        ),
    )

    rules_by_precedence = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    )
    rule_matches = [
        when(_matches_rule(rule), lit([rule.name, rule.verdict]))
        for rule in rules_by_precedence
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    meets_soft_limit = (size("soft_terms") > 1) & (
        col("soft_weight") >= vocabulary.soft_limit
    )
    term_verdict = when((size("strict_terms") > 0) | meets_soft_limit, BLOCK).otherwise(
        ALLOW
    )
    return with_struct_fields(
        parsed_df,
        struct(
            best_match[0].alias("rule"),
            coalesce(best_match[1], term_verdict).alias("verdict"),
        ),
    )


def _matches_rule(rule: Rule) -> Column:
    in_domain = concat(lit("."), "host").endswith(lower_ascii(lit(f".{rule.host}")))
    return in_domain & col("path").startswith(rule.path)


def _match_vocabulary(url: Column, vocabulary: UrlVocabulary) -> Column:
    strict_terms = {term.lower() for term in vocabulary.strict}
    soft_weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}
    automaton = ahocorasick.Automaton()
    for term in sorted({*strict_terms, *soft_weights}):
        automaton.add_word(term, term)
    automaton.make_automaton()

    def find_terms(raw_url: str) -> tuple[list[str], list[str], float]:
        padded_url = f" {unquote(raw_url).lower()} "
        matched_terms = {
            term
            for end_index, term in (
                automaton.iter(padded_url) if len(automaton) else ()
            )
            if not padded_url[end_index - len(term)].isalpha()
            and not padded_url[end_index + 1].isalpha()
        }
        soft_matches = sorted(matched_terms - strict_terms)
        return (
            sorted(matched_terms & strict_terms),
            soft_matches,
            sum(soft_weights[term] for term in soft_matches),
        )

    return map_values(
        find_terms,
        "strict_terms array<string>, soft_terms array<string>, soft_weight double",
        url,
    )
