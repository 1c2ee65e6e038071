"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., 2019).

Abuse often names the group it targets, so a plain classifier learns that identity terms are toxic. Each labelled
sentence with such a term is paired with counterfactuals that name another group, and score differences are penalised.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pitchwork.errors import SettingsError, require_above
from pitchwork.llm.labelled import Sample, logistic, with_score

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "japanese",
        "canadian",
        "nigerian",
        "turkish",
    ),
    (
        "americans",
        "mexicans",
        "indians",
        "asians",
        "africans",
        "europeans",
        "arabs",
        "immigrants",
        "refugees",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)

# Word prefixes are also features, so that word forms missing from the training sample are still recognised.
STEM_LENGTHS = (3, 5, 7)
MAX_WORD_SHARE = 0.8

# A feature's evidence is the z-score of its count in toxic texts, against a baseline of being MIN_LIFT times more
# frequent there. Topic or language can cause a smaller lift by chance. Counts are capped at MAX_TERM_COUNT per text.
MIN_LIFT = 3
MAX_TERM_COUNT = 3
MIN_EVIDENCE = 2.0
MAX_FEATURES = 3000
ITERATIONS = 150

# Fraction of features dropped in each training step, so that a strongly toxic word scores highly even on its own.
DROPOUT = 0.25

# Term frequency saturation and length normalisation follow BM25 (Robertson and Zaragoza, 2009). Length is the number
# of distinct features, so padding a text with repetition does not mask toxicity.
SATURATION = 8.0
LENGTH_NORMALIZATION = 0.6
REFERENCE_LENGTH = 300

PASSAGE_WORDS = 500

WORD_PATTERN = re.compile(r"\w+")
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over a passage's words, stems and length. Length corrects for chance matches in long text."""

    weights: Mapping[str, float]
    length_weight: float
    bias: float

    def log_odds(self, text: str) -> float:
        """Return the log of the mean odds over all passages, so that a long text cannot dilute an abusive passage."""
        words = WORD_PATTERN.findall(text.lower())
        num_passages = max(math.ceil(len(words) / PASSAGE_WORDS), 1)
        bounds = pairwise(
            len(words) * i // num_passages for i in range(num_passages + 1)
        )
        passage_logits = [
            self._passage_log_odds(words[start:end]) for start, end in bounds
        ]
        return float(np.logaddexp.reduce(passage_logits)) - math.log(num_passages)

    def _passage_log_odds(self, words: list[str]) -> float:
        counts = _count_words_and_stems(words)
        contributions = (
            self.weights[name] * _bm25_term_weight(counts[name], len(counts))
            for name in counts
            if name in self.weights
        )
        return (
            self.bias
            + self.length_weight * _length_feature(counts)
            + math.fsum(contributions)
        )


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``values`` at (``rows``, ``columns``)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, entries: Sequence[Mapping[int, float]], width: int) -> "SparseRows":
        rows = np.repeat(np.arange(len(entries)), np.fromiter(map(len, entries), int))
        columns = np.fromiter(chain.from_iterable(entries), int)
        values = np.fromiter(
            chain.from_iterable(entry.values() for entry in entries), float
        )
        return cls(rows, columns, values, (len(entries), width))

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def features(text: str) -> Counter:
    return _count_words_and_stems(WORD_PATTERN.findall(text.lower()))


def fit_toxicity(
    sample: Sample,
    pairing: float = 5.0,
    caution: float = 3.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Minimise the log loss plus ``pairing`` times each sentence's mean squared counterfactual logit difference.

    Feature weights are non-negative, so benign words cannot offset abuse. Each weight has a normal prior with standard
    deviation (evidence / ``caution``)^2, which shrinks spurious correlations. A model fitted on an empty sample scores
    everything as non-toxic.
    """
    if pairing < 0:
        raise SettingsError(f"pairing must not be negative, got {pairing!r}")
    require_above("caution", caution)
    evidence = _select_features(sample)
    feature_indices = {feature: i for i, feature in enumerate(evidence)}
    length_index = len(feature_indices)
    bias_index = len(feature_indices) + 1

    def vectorize(counts: Counter) -> dict[int, float]:
        values = {
            feature_indices[name]: _bm25_term_weight(count, len(counts))
            for name, count in counts.items()
            if name in feature_indices
        }
        return values | {length_index: -_length_feature(counts), bias_index: 1.0}

    examples = [vectorize(features(text)) for text in sample.texts]
    pair_deltas = [
        {
            feature_indices[name]: delta * math.sqrt(pairing * weight)
            for name, delta in deltas
            if name in feature_indices
        }
        for deltas, weight in _counterfactual_feature_deltas(
            sample.texts, identity_terms
        ).items()
    ]
    precisions = np.array(
        [*((caution / z_score) ** 4 for z_score in evidence.values()), 0.1, 0.0]
    )
    weights = _minimise_loss(
        SparseRows.of(examples, bias_index + 1),
        sample.labels,
        SparseRows.of(pair_deltas, bias_index + 1),
        precisions,
    )
    lexicon = {
        feature: float(weight)
        for feature, weight in zip(feature_indices, weights)
        if weight
    }
    return ToxicityModel(
        lexicon,
        -float(weights[length_index]),
        float(weights[bias_index]) + sample.prior_shift,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with each row's probability of being toxic, overwriting any existing one.

    The score depends only on the row's full text. Null text is treated as empty and scored by the bias alone.
    """
    return with_score(docs, model.log_odds, text_col)


def generate_counterfactuals(
    words: list[str], identity_terms: Sequence[Sequence[str]]
) -> Iterator[list[str]]:
    """Yield every variant of a sentence with one identity term replaced by another from the same category."""
    for category in identity_terms:
        for term in filter(words.__contains__, category):
            yield from (
                [replacement if word == term else word for word in words]
                for replacement in category
                if replacement != term
            )


def _count_words_and_stems(words: list[str]) -> Counter:
    """Count words and stems once per distinct preceding word, ignoring consecutive repeats and duplicated lines."""
    deduped_words = [
        word
        for previous, word in dict.fromkeys(pairwise(["", *words]))
        if word != previous
    ]
    return Counter(
        deduped_words
        + [
            word[:size] + "-"
            for size in STEM_LENGTHS
            for word in deduped_words
            if len(word) > size
        ]
    )


def _bm25_term_weight(count: int, length: int = REFERENCE_LENGTH) -> float:
    length_norm = 1 + LENGTH_NORMALIZATION * (length / REFERENCE_LENGTH - 1)
    return count * (SATURATION + 1) / (count + SATURATION * length_norm)


def _length_feature(counts: Counter) -> float:
    return math.log1p(len(counts) / REFERENCE_LENGTH)


def _select_features(sample: Sample) -> dict[str, float]:
    """Select the features with the highest evidence (z-score) among those in at least two toxic texts.

    Stems dominated by a single word are excluded, since an insult does not make other words with its prefix toxic.
    """
    doc_freqs = Counter()
    for text in compress(sample.texts, sample.labels == 1):
        doc_freqs.update(features(text).keys())
    candidates = {feature for feature, count in doc_freqs.items() if count > 1}
    for word in [feature for feature in candidates if not feature.endswith("-")]:
        stems = _count_words_and_stems([word]).keys() - {word}
        candidates -= {
            stem for stem in stems if doc_freqs[word] > MAX_WORD_SHARE * doc_freqs[stem]
        }
    counts_by_label = (Counter(), Counter())
    sizes_by_label = [1, 1]
    for counts, label in zip(map(features, sample.texts), sample.labels):
        counts_by_label[label].update(
            {
                feature: min(counts[feature], MAX_TERM_COUNT)
                for feature in candidates.intersection(counts)
            }
        )
        sizes_by_label[label] += len(counts)
    expected_rate = (
        MIN_LIFT
        * sizes_by_label[1]
        / (MIN_LIFT * sizes_by_label[1] + sizes_by_label[0])
    )

    def compute_z_score(feature: str) -> float:
        total = counts_by_label[0][feature] + counts_by_label[1][feature]
        return (counts_by_label[1][feature] - expected_rate * total) / math.sqrt(
            total * expected_rate * (1 - expected_rate)
        )

    ranked = sorted(
        ((compute_z_score(feature), feature) for feature in candidates), reverse=True
    )
    return {
        feature: z_score
        for z_score, feature in ranked[:MAX_FEATURES]
        if z_score >= MIN_EVIDENCE
    }


def _counterfactual_feature_deltas(
    texts: Iterable[str], identity_terms: Sequence[Sequence[str]]
) -> Counter:
    """Return the feature deltas from identity term swaps, weighted so that each sentence has a total weight of 1."""
    delta_weights = Counter()
    terms = set(chain.from_iterable(identity_terms))
    for sentence in chain.from_iterable(
        SENTENCE_PATTERN.findall(text.lower()) for text in texts
    ):
        words = WORD_PATTERN.findall(sentence)
        if terms.isdisjoint(words):
            continue
        original, counterfactuals = _count_words_and_stems(words), list(
            map(_count_words_and_stems, generate_counterfactuals(words, identity_terms))
        )
        for swapped in counterfactuals:
            changed_features = sorted(
                {name for name, _ in original.items() ^ swapped.items()}
            )
            deltas = tuple(
                (
                    name,
                    _bm25_term_weight(swapped[name])
                    - _bm25_term_weight(original[name]),
                )
                for name in changed_features
            )
            delta_weights[deltas] += 1 / len(counterfactuals)
    return delta_weights


def _minimise_loss(
    examples: SparseRows,
    labels: np.ndarray,
    pair_deltas: SparseRows,
    precisions: np.ndarray,
) -> np.ndarray:
    """Run full-batch projected Adam. The last two weights are for length and bias; only the bias can be negative."""
    weights, first_moment, second_moment = np.zeros((3, examples.shape[1]))
    weights[-1] = math.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 1))
    rng = np.random.default_rng(0)
    droppable = examples.columns < len(weights) - 2
    for step, learning_rate in enumerate(np.linspace(0.3, 0, ITERATIONS), 1):
        dropout_mask = droppable & (rng.random(len(droppable)) < DROPOUT)
        masked_examples = examples._replace(
            values=np.where(dropout_mask, 0, examples.values)
        )
        gradient = precisions * weights
        gradient += masked_examples.transposed_times(
            logistic(masked_examples.times(weights)) - labels
        )
        gradient += 2 * pair_deltas.transposed_times(pair_deltas.times(weights))
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
