"""Classify tokens with a lexicon and score texts with the clause grammar."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from salesnest.llm.toxicity.grammar import (
    CLAUSE_BOUNDARIES,
    DEFAULT_WEIGHTS,
    TRIGGER_CLASSES,
    Pattern,
    compile_clause_grammar,
)
from salesnest.llm.toxicity.words import (
    CONTRACTIONS,
    LEET_SUBSTITUTIONS,
    PUNCTUATION,
    get_seed_classes,
)

# Long texts contain incidental slights, so their count is normalised to this many characters.
SLIGHT_SPAN = 1000

WORD = re.compile(r"\w+(?:'\w+)?")
# A quote directly after a word or punctuation, such as an inch mark, does not open a quotation.
_CLOSING_QUOTE = rf"(?<=[\w.!?,])[{PUNCTUATION['quote']}]"
_TOKEN = re.compile(
    f"{WORD.pattern}|(?P<unquote>{_CLOSING_QUOTE})|[{''.join(PUNCTUATION.values())}]"
)
_OBFUSCATED = re.compile(rf"[{''.join(LEET_SUBSTITUTIONS.values())}]|(.)\1\1")
_DIGIT_TO_LETTER = str.maketrans(
    {digit: letter for letter, digit in LEET_SUBSTITUTIONS.items()}
)


class Clause(NamedTuple):
    """A matched clause with code point offsets ``start`` and ``end``, weighted by ``share``."""

    start: int
    end: int
    pattern: Pattern
    share: float


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace curly apostrophes, preserving character offsets."""
    return pc.replace_substring(pc.utf8_lower(texts), "’", "'")


class ToxicityModel:
    """A toxicity scorer that combines the clause grammar, its weights and a lexicon.

    ``lexicon`` maps additional words and ``stem*`` prefixes to token classes. Built-in insults also
    match when obfuscated with leetspeak digits or repeated letters.
    """

    def __init__(
        self,
        lexicon: Mapping[str, str] | None = None,
        weights: Mapping[str, float] | None = None,
    ):
        self.lexicon = dict(sorted((lexicon or {}).items()))
        self.weights = DEFAULT_WEIGHTS | dict(weights or {})
        seeds = get_seed_classes()
        terms = {
            term: (token_class,) for term, token_class in (seeds | self.lexicon).items()
        }
        self._stems = {
            term[:-1]: classes for term, classes in terms.items() if term.endswith("*")
        }
        self._words = {
            term: classes for term, classes in terms.items() if not term.endswith("*")
        }
        self._words |= CONTRACTIONS
        insults = (
            word
            for word, token_class in seeds.items()
            if token_class in ("insult", "slight")
        )
        self._skeletons = {
            _canonicalise_word(word): self._words[word] for word in insults
        }
        self._longest_first = tuple(sorted(self._stems, key=len, reverse=True))
        self._grammar = compile_clause_grammar()

    def clauses(self, texts: pa.Array) -> list[list[Clause]]:
        """Return the matched clauses for each text."""
        texts = normalise_texts(texts)
        # Skip texts with no insult or violence term, since the grammar cannot match them.
        trigger_mask = pc.match_substring_regex(texts, self._trigger()).to_pylist()
        return [
            list(self._run(text.as_py())) if has_trigger else []
            for text, has_trigger in zip(texts, trigger_mask)
        ]

    def weight(self, clause: Clause) -> float:
        """Return the probability that this clause alone makes its text toxic."""
        return (
            1.0
            - (1.0 - math.prod(map(self.weights.get, clause.pattern))) ** clause.share
        )

    def score(self, clauses: Iterable[Clause]) -> float:
        """Return the probability that at least one clause makes the text toxic (noisy-OR)."""
        return 1.0 - math.prod(1.0 - self.weight(clause) for clause in clauses)

    def _trigger(self) -> str:
        words = [
            word
            for word, classes in self._words.items()
            if classes[0] in TRIGGER_CLASSES
        ]
        spellings = [
            *map(re.escape, words),
            *map(_build_obfuscation_pattern, self._skeletons),
        ]
        whole_word_pattern = f"(?:{'|'.join(spellings)})(?:$|[^a-z])"
        return f"(?:^|[^a-z])(?:{'|'.join([whole_word_pattern, *map(re.escape, self._stems)])})"

    def _classes(self, token: str) -> tuple[str, ...]:
        if token in self._words:
            return self._words[token]
        if token.startswith(self._longest_first):
            return self._stems[next(filter(token.startswith, self._longest_first))]
        if _OBFUSCATED.search(token):
            return self._skeletons.get(_canonicalise_word(token), ("word",))
        return ("word",)

    def _run(self, text: str) -> Iterator[Clause]:
        state, start, end = 0, None, 0
        slight_share = SLIGHT_SPAN / max(len(text), SLIGHT_SPAN)
        for token in _TOKEN.finditer(text + "\n"):
            for token_class in (
                ("unquote",) if token["unquote"] else self._classes(token[0])
            ):
                state, pattern = self._grammar[state][token_class]
                if pattern:
                    yield Clause(
                        start,
                        end,
                        pattern,
                        slight_share if "slight" in pattern else 1.0,
                    )
                if token_class in CLAUSE_BOUNDARIES:
                    start = None
                else:
                    start = token.start() if start is None else start
                    end = token.end()


def _canonicalise_word(word: str) -> str:
    """Replace leetspeak digits with letters and collapse consecutive repeated letters."""
    return "".join(letter for letter, _ in groupby(word.translate(_DIGIT_TO_LETTER)))


def _build_obfuscation_pattern(skeleton: str) -> str:
    """Build a regex that matches all words with the canonical form ``skeleton``."""
    return "".join(
        f"[{letter}{LEET_SUBSTITUTIONS.get(letter, '')}]+" for letter in skeleton
    )
