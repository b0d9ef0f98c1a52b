"""Learn the lexicon and grammar weights from a bounded sample of labelled texts."""

import heapq
import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa

from salesnest.llm.toxicity.grammar import DEFAULT_WEIGHTS
from salesnest.llm.toxicity.model import WORD, ToxicityModel, normalise_texts

STEM_LENGTHS = (4, 5, 6)
# P-value threshold for a term's association with toxic texts.
SIGNIFICANCE = 1e-4
# Minimum ratio of toxic to clean occurrences to classify a term as a slight or an insult.
SLIGHT_ODDS, INSULT_ODDS = 3, 25
# Minimum marginal gain for a new term, where a toxic text with n known insults scores log(1 + n).
MIN_TERM_GAIN = 0.7
CLEAN_OCCURRENCE_PENALTY = 0.25
SKETCH_SIZE = 16
# Pseudo-count of labelled clauses given to each default weight.
PRIOR_STRENGTH = 10


def learn_lexicon(toxic: pa.Array, clean: pa.Array) -> dict[str, str]:
    """Select words and stems that distinguish toxic texts, classifying each as insult or slight.

    Selection is greedy, so a benign word that only co-occurs with insults has little marginal gain.
    """
    docs = list(_drop_near_duplicates(toxic))
    postings, clean_counts = _find_significant_terms(docs, clean)
    covered_words = [set() for _ in docs]

    def marginal_gain(term: str) -> float:
        new_counts = Counter(
            doc_idx
            for doc_idx, word in postings[term]
            if word not in covered_words[doc_idx]
        )
        gain = sum(
            math.log1p(count / (len(covered_words[doc_idx]) + 1))
            for doc_idx, count in new_counts.items()
        )
        return gain - CLEAN_OCCURRENCE_PENALTY * clean_counts[term]

    def is_insult(term: str) -> bool:
        return len(postings.get(term, ())) >= INSULT_ODDS * (clean_counts[term] + 1)

    queue = sorted(
        (-marginal_gain(term), -len(term.rstrip("*")), term) for term in postings
    )
    lexicon = {}
    while queue and -queue[0][0] >= MIN_TERM_GAIN:
        cached_priority, specificity, term = heapq.heappop(queue)
        if (priority := -marginal_gain(term)) > cached_priority:
            heapq.heappush(queue, (priority, specificity, term))
            continue
        lexicon[term] = "insult" if is_insult(term) else "slight"
        for doc_idx, word in postings[term]:
            covered_words[doc_idx].add(word)
            if is_insult(word) and not is_insult(term):
                lexicon[word] = "insult"
    return lexicon


def learn_weights(
    model: ToxicityModel, toxic: pa.Array, clean: pa.Array, clean_weight: float
) -> dict[str, float]:
    """Fit maximum a posteriori arc weights by coordinate ascent, starting from the defaults.

    Clean texts are weighted by ``clean_weight`` to correct for unequal class sampling rates.
    """
    doc_clauses = model.clauses(toxic) + model.clauses(clean)
    matched_indices = [
        doc_idx for doc_idx, clauses in enumerate(doc_clauses) if clauses
    ]
    weights = dict(DEFAULT_WEIGHTS)
    patterns = sorted({clause.pattern for clauses in doc_clauses for clause in clauses})
    pattern_counts = np.zeros((len(matched_indices), len(patterns)))
    for row, doc_idx in enumerate(matched_indices):
        for clause in doc_clauses[doc_idx]:
            pattern_counts[row, patterns.index(clause.pattern)] += clause.share
    is_toxic = np.array(matched_indices) < len(toxic)

    def log_posterior(name: str, value: float) -> float:
        trial_weights = weights | {name: value}
        log_p_clean = pattern_counts @ np.log1p(
            [-math.prod(map(trial_weights.get, pattern)) for pattern in patterns]
        )
        default = DEFAULT_WEIGHTS[name]
        return (
            np.log(-np.expm1(log_p_clean[is_toxic])).sum()
            + clean_weight * log_p_clean[~is_toxic].sum()
            + PRIOR_STRENGTH
            * (default * math.log(value) + (1 - default) * math.log1p(-value))
        )

    grid = [step / 100 for step in range(1, 100)]
    for name in 3 * list(weights):
        weights[name] = grid[np.argmax([log_posterior(name, value) for value in grid])]
    return weights


def _find_significant_terms(
    toxic: list[set[str]], clean: pa.Array
) -> tuple[dict[str, list], Counter]:
    """Return (document index, word) postings for significantly toxic terms, and clean counts."""
    toxic_words, clean_words = Counter(), Counter()
    for words in toxic:
        toxic_words.update(words)
    for words in _words(clean):
        clean_words.update(set(words))
    toxic_rate = toxic_words.total() / max(toxic_words.total() + clean_words.total(), 1)
    toxic_counts = _count_terms(toxic_words)
    clean_counts = _count_terms(clean_words, among=toxic_counts)
    significant = {
        term
        for term, count in toxic_counts.items()
        if count >= SLIGHT_ODDS * clean_counts[term]
        and _log_p_value_bound(count, clean_counts[term], toxic_rate)
        < math.log(SIGNIFICANCE)
    }
    terms_by_word = {
        word: terms
        for word in toxic_words
        if (terms := significant.intersection(_expand_terms(word)))
    }
    postings = defaultdict(list)
    for doc_idx, words in enumerate(toxic):
        for word in words & terms_by_word.keys():
            for term in terms_by_word[word]:
                postings[term].append((doc_idx, word))
    multi_doc_postings = {
        term: entries
        for term, entries in postings.items()
        if entries[0][0] != entries[-1][0]
    }
    return multi_doc_postings, clean_counts


def _log_p_value_bound(num_toxic: int, num_clean: int, toxic_rate: float) -> float:
    """Return an upper bound on the log p-value of a term's toxic occurrence count."""
    return math.log(math.comb(num_toxic + num_clean, num_clean)) + num_toxic * math.log(
        toxic_rate
    )


def _drop_near_duplicates(texts: pa.Array) -> Iterator[set[str]]:
    """Yield each text's word set, unless most of its bottom-k shingle sketch was already seen."""
    seen_hashes = set()
    for words in _words(texts):
        shingles = map(" ".join, zip(words, words[1:], words[2:]))
        sketch = heapq.nsmallest(
            SKETCH_SIZE, {zlib.crc32(shingle.encode()) for shingle in shingles}
        )
        if 2 * len(seen_hashes.intersection(sketch)) <= len(sketch):
            yield set(words)
        seen_hashes.update(sketch)


def _words(texts: pa.Array) -> Iterator[list[str]]:
    return (WORD.findall(text.as_py()) for text in normalise_texts(texts))


def _expand_terms(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _count_terms(word_counts: Counter, among: Container[str] | None = None) -> Counter:
    term_counts = Counter()
    for word, count in word_counts.items():
        for term in _expand_terms(word):
            if among is None or term in among:
                term_counts[term] += count
    return term_counts
