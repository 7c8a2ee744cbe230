"""Detect abusive terms in a text and weight them by spelling and surrounding context."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from math import exp, log, log1p
from typing import NamedTuple

from tillhouse.llm.lexicon import FuzzyLexicon

# Maps each opening quotation mark to its closing mark.
_QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "»": "«"}
# Matches quotation marks and words, including words with symbols in place of inner letters.
_TOKEN = re.compile(r"""\w+(?:[*@$!]\w+)*|["“”„«»]""")
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
# Prior probability that a word in the vocabulary is abusive.
_PRIOR_SHARE = 1e-3
# Frequency of an abusive term in clean texts, relative to an ordinary word.
_LEAKAGE = 0.05
MIN_STRENGTH = 0.05
_CONFIDENCE_DECAY_PER_EDIT = 0.7
_MAX_CACHED_WORDS = 200_000
# Cap on abuse density per hundred words; higher densities add no signal.
_SATURATION_DENSITY = 3.0


@dataclass(frozen=True)
class ContextConfig:
    """Settings for distinguishing quotation from abuse using a term's context window.

    Attributes:
        window: number of tokens to search for cues on either side of the term.
        longest_quote: maximum number of tokens that a pair of quotation marks may enclose.
        quoted, reported, addressed: weight multipliers for a term inside quotation marks, near a
            reported-speech cue, and, if neither applies, near a cue that it targets the reader.
    """

    window: int = 5
    longest_quote: int = 40
    quoted: float = 0.15
    reported: float = 0.4
    addressed: float = 1.5
    reporting_cues: frozenset[str] = frozenset(
        "said says wrote writes called shouted quoted quote reported alleged "
        "word words term terms insult slur means".split()
    )
    addressing_cues: frozenset[str] = frozenset(
        "you your yours yourself yourselves".split()
    )


class TermMatch(NamedTuple):
    """A token that matches a lexicon term, with its context-adjusted weight."""

    position: int
    word: str
    term: str
    edits: int
    context: str
    weight: float


@dataclass(frozen=True)
class Lexicon:
    """Word statistics learned from labelled examples.

    Attributes:
        counts: number of toxic and clean examples containing each word. Covers the abusive terms
            and the ordinary words that look like misspellings of them.
        toxic_share: fraction of all word occurrences that are in toxic examples.
        given: predefined terms that have full strength regardless of the labels.
    """

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    toxic_share: float = 0.5
    given: frozenset[str] = frozenset()

    def log_odds(self, n_toxic, n_clean):
        """Return the log odds that a word is abusive. The counts may be numbers or columns."""
        purity = 1 - _LEAKAGE * (1 - self.toxic_share)
        return (
            n_toxic * log(purity / self.toxic_share)
            + n_clean * log(_LEAKAGE)
            + log(_PRIOR_SHARE)
        )

    def strength(self, n_toxic: int, n_clean: int) -> float:
        """Return P(abusive) times the word's toxic fraction, or 0 if below ``MIN_STRENGTH``."""
        probability = 1 / (1 + exp(min(-self.log_odds(n_toxic, n_clean), 50)))
        strength = probability * n_toxic / max(n_toxic + n_clean, 1)
        return strength if strength >= MIN_STRENGTH else 0.0


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and quotation marks."""
    return _TOKEN.findall(text.lower())


class AbuseDetector:
    """Finds and weights lexicon terms. Each task builds its own, because it caches lookups."""

    def __init__(self, lexicon: Lexicon, config: ContextConfig = ContextConfig()):
        self._lexicon, self._context = lexicon, config
        learned = {
            word: lexicon.strength(*counts) for word, counts in lexicon.counts.items()
        }
        self._strengths = learned | dict.fromkeys(lexicon.given, 1.0)
        self._terms = FuzzyLexicon(
            word for word, strength in self._strengths.items() if strength
        )
        self._related: dict[str, list[tuple[str, int]]] = {}
        self._unrelated: set[str] = set()

    def spellings(self, words: Collection[str]) -> dict[str, list[tuple[str, int]]]:
        """Map each fuzzy-matched word, including leetspeak, to its ``(term, edits)`` candidates."""
        decoded = {
            word: word.translate(_LEETSPEAK_TABLE)
            for word in words
            if not word.isalpha()
        }
        matches = self._terms.spellings([*words, *decoded.values()])
        leet_matches = {
            word: matches[plain] for word, plain in decoded.items() if plain in matches
        }
        return leet_matches | {word: matches[word] for word in matches.keys() & words}

    def hits(self, tokens: list[str], label: int | None = None) -> list[TermMatch]:
        """Find term matches. Pass a training example's ``label`` to use leave-one-out counts."""
        if len(self._unrelated) + len(self._related) > _MAX_CACHED_WORDS:
            self._unrelated.clear()
            self._related.clear()
        words = set(tokens) - self._unrelated
        if uncached := words.difference(self._related):
            self._related |= {word: [] for word in uncached if word in self._strengths}
            self._related |= self.spellings(uncached)
            self._unrelated |= uncached.difference(self._related)
        best_matches = {}
        for word in words - self._unrelated:
            if best_match := self._reading(word, label):
                best_matches[word] = best_match
        if not best_matches:
            return []
        quoted = self._quoted_positions(tokens)
        matches = []
        for position, word in enumerate(tokens):
            if word in best_matches:
                weight, term, edits = best_matches[word]
                context, factor = self._context_at(tokens, position, position in quoted)
                matches.append(
                    TermMatch(position, word, term, edits, context, weight * factor)
                )
        return matches

    def _reading(self, word: str, label: int | None) -> tuple[float, str, int] | None:
        """Return ``(weight, term, edits)`` for the word's most abusive match, if any."""
        if word in self._lexicon.given:
            return 1.0, word, 0
        n_toxic, n_clean = self._lexicon.counts.get(word, (0, 0))
        if label is not None:
            n_toxic = max(n_toxic - label, 0)
            n_clean = max(n_clean - 1 + label, 0)
        if strength := self._lexicon.strength(n_toxic, n_clean):
            return strength, word, 0
        # A word seen mostly in clean texts is a legitimate word, not a misspelling.
        if n_clean > n_toxic:
            return None
        candidates = (
            (self._strengths[term] * _CONFIDENCE_DECAY_PER_EDIT**edits, term, edits)
            for term, edits in self._related[word]
            if term != word
        )
        return max(candidates, default=None)

    def _quoted_positions(self, tokens: list[str]) -> set[int]:
        quoted, start = set(), None
        for position, token in enumerate(tokens):
            is_open = (
                start is not None
                and position - start <= self._context.longest_quote + 1
            )
            if is_open and token == _QUOTES[tokens[start]]:
                quoted.update(range(start, position))
                start = None
            elif token in _QUOTES and not is_open:
                start = position
        return quoted

    def _context_at(
        self, tokens: list[str], position: int, is_quoted: bool
    ) -> tuple[str, float]:
        config = self._context
        window_tokens = tokens[
            max(position - config.window, 0) : position + config.window + 1
        ]
        is_reported = not config.reporting_cues.isdisjoint(window_tokens)
        if is_quoted:
            return "quoted", config.quoted * (config.reported if is_reported else 1)
        if is_reported:
            return "reported", config.reported
        if not config.addressing_cues.isdisjoint(window_tokens):
            return "addressed", config.addressed
        return "plain", 1.0


def extract_features(matches: list[TermMatch], n_tokens: int) -> list[float]:
    """Return a text's linear model features: intercept, abusive term variety and abuse density."""
    max_weights: dict[str, float] = {}
    for match in matches:
        max_weights[match.term] = max(match.weight, max_weights.get(match.term, 0.0))
    density = sum(match.weight for match in matches) / max(n_tokens / 100, 1)
    return [
        1.0,
        log1p(sum(max_weights.values())),
        log1p(min(density, _SATURATION_DENSITY)),
    ]
