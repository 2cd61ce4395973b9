"""High-recall patterns for candidate credentials, and the features used to classify them."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

# Publicly documented credential formats, followed by generic patterns. Group 1 captures the
# candidate. When matches overlap, the earlier rule takes precedence.
RULES = {
    "private_key": (
        r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]+-----END [A-Z ]{0,20}KEY-----)"
    ),
    "aws_key": r"\b((?:AKIA|ASIA)[A-Z0-9]{16})",
    "github_token": r"\b(gh[pousr]_[A-Za-z0-9]{36,})",
    "slack_token": r"\b(xox[abprs]-[A-Za-z0-9-]{10,})",
    "stripe_key": r"\b([rs]k_(?:live|test)_[A-Za-z0-9]{16,})",
    "google_key": r"\b(AIza[\w-]{35})",
    "web_token": r"(?:^|[^\w-])(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})",
    "url_password": r"://[^\s:/@]{1,64}:([^\s:/@]{4,})@",
    "bearer": r"\bBearer ([\w.+/=${}<>-]{8,})",
    "assignment": (
        r"(?i:passw(?:or)?d|pwd|secret|token|credentials?|(?:api|access|secret|auth)[_-]?key)"
        r"""["']?[ \t]{0,8}[:=][ \t]{0,8}["']?([^\s"']{5,}[^\s"'.,;])"""
    ),
    "opaque": r"([\w+/-]{20,}={0,2})",
}
_LETTER_BESIDE_DIGIT = r"[A-Za-z][0-9]|[0-9][A-Za-z]"
# Matches every text that contains a candidate, so Arrow can prefilter a batch in a single scan.
CANDIDATE_PREFILTER = "|".join({**RULES, "opaque": _LETTER_BESIDE_DIGIT}.values())

_PATTERNS = {rule: re.compile(pattern, re.ASCII) for rule, pattern in RULES.items()}
_CONTEXT_CHARS = 60
_WORDS_BEFORE, _WORDS_AFTER = 3, 2
_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[^\W\d_][^\W\d_A-Z]*")
_WORD_LENGTHS = range(12, 2, -1)
_MIN_WORD_FREQUENCY = 5


class Candidate(NamedTuple):
    """A potential credential with its start offset and surrounding context."""

    rule: str
    value: str
    before: str
    after: str
    path: str
    start: int = 0

    @property
    def end(self) -> int:
        """The exclusive end offset of the value."""
        return self.start + len(self.value)

    def neighbours(self) -> list[str]:
        """Return the context words before the value (nearest first), then those after it."""
        return (
            _tokenize(self.before)[::-1][:_WORDS_BEFORE]
            + _tokenize(self.after)[:_WORDS_AFTER]
        )

    def path_words(self) -> list[str]:
        """Return the path's words in reverse, or ``[]`` if it has no directory or extension."""
        return _tokenize(self.path)[::-1] if re.search(r"[/\\.]", self.path) else []


def extract_candidates(text: str, path: str) -> list[Candidate]:
    """Return the non-overlapping candidates in ``text``, sorted by start offset."""
    candidates = []
    matched_mask = bytearray(len(text))
    for rule, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            is_word = rule == "opaque" and not re.search(_LETTER_BESIDE_DIGIT, match[1])
            if not is_word and matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                before = text[max(0, start - _CONTEXT_CHARS) : start]
                after = text[end : end + _CONTEXT_CHARS]
                candidates.append(Candidate(rule, match[1], before, after, path, start))
    return sorted(candidates, key=lambda candidate: candidate.start)


@dataclass(frozen=True)
class Lexicon:
    """A dictionary of common words and per-word log-odds, learned from labelled findings."""

    dictionary: frozenset[str]
    neighbour_odds: dict[str, float]
    path_odds: dict[str, float]

    @classmethod
    def learn(
        cls,
        candidates: Sequence[Candidate],
        labels: Sequence[bool],
        words: Iterable[str] = (),
    ) -> Lexicon:
        """Fit a lexicon to labelled candidates.

        The dictionary contains ``words`` plus the findings' frequent words, ignoring secret values.
        """
        word_sets = (
            set(
                _tokenize(
                    f"{c.before} {'' if is_secret else c.value} {c.after} {c.path}"
                )
            )
            for c, is_secret in zip(candidates, labels)
        )
        return cls(
            frozenset([*_frequent_words(word_sets), *map(str.lower, words)]),
            _log_odds(
                [set(candidate.neighbours()) for candidate in candidates], labels
            ),
            _log_odds(
                [set(candidate.path_words()) for candidate in candidates], labels
            ),
        )

    def features(self, candidate: Candidate) -> list[float]:
        """Extract length, character, dictionary coverage, path, context word and rule features."""
        value = candidate.value
        return [
            len(value),
            *_character_features(value),
            self.coverage(value),
            *_summarize_log_odds(self.path_odds, candidate.path_words()),
            *_summarize_log_odds(self.neighbour_odds, candidate.neighbours()),
            *(candidate.rule == rule for rule in RULES),
        ]

    def coverage(self, value: str) -> float:
        """Return the fraction of ``value`` covered by dictionary words (greedy longest match)."""
        lowered, offset, covered = value.lower(), 0, 0
        while offset < len(lowered):
            substrings = (lowered[offset : offset + length] for length in _WORD_LENGTHS)
            word = next(
                (substring for substring in substrings if substring in self.dictionary),
                "",
            )
            covered += len(word) * (len(word) >= _WORD_LENGTHS[-1])
            offset += len(word) or 1
        return covered / max(len(lowered), 1)


def _character_features(value: str) -> list[float]:
    """Compute entropy and rates of repeats, sequences (``abc``) and character-class transitions."""
    length = max(len(value), 1)
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    deltas = Counter(ord(second) - ord(first) for first, second in pairwise(value))
    classes = [
        0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3
        for c in value
    ]
    transitions = Counter(4 * first + second for first, second in pairwise(classes))
    return [
        entropy,
        deltas[0] / length,
        deltas[1] / length,
        *(transitions[i] / length for i in range(16)),
    ]


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _frequent_words(word_sets: Iterable[set[str]]) -> list[str]:
    counts = Counter(word for words in word_sets for word in words)
    return [word for word, count in counts.items() if count >= _MIN_WORD_FREQUENCY]


def _log_odds(word_sets: list[set[str]], labels: Sequence[bool]) -> dict[str, float]:
    """Compute the smoothed log-odds of a secret given each frequent word, relative to the prior.

    Words missing from the result are treated as 0.
    """
    counts = Counter(
        (word, label) for words, label in zip(word_sets, labels) for word in words
    )
    prior_odds = (sum(labels) + 1) / (len(labels) - sum(labels) + 1)
    return {
        word: math.log(
            (counts[word, True] + 1) / (counts[word, False] + 1) / prior_odds
        )
        for word in _frequent_words(word_sets)
    }


def _summarize_log_odds(
    log_odds: dict[str, float], words: list[str]
) -> tuple[float, float, float]:
    values = [log_odds.get(word, 0.0) for word in words] or [0.0]
    return values[0], min(values), max(values)
