"""A quality classifier based on averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017)."""

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from pitchwork.errors import require_above, require_integer
from pitchwork.llm.labelled import Sample, with_score

BUCKET_BITS = 16
NGRAM_LENGTHS = range(2, 5)

# 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Sentinel token for a word that repeats the previous one. Averaging unigrams cannot otherwise detect such repeats.
ECHO = "\x00"


@dataclass(frozen=True)
class SubwordModel:
    """Classifier parameters. Class probabilities are ``softmax(mean feature embedding @ output + bias)``."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def subword_features(text: str) -> np.ndarray:
    """Return the hash buckets of all words and their character n-grams, with words space-padded for the n-grams.

    Case and punctuation are preserved because they are strong quality signals.
    """
    words = text.split()
    words = [
        ECHO if word == previous else word
        for word, previous in zip(words, [None, *words])
    ]
    hashes = [np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint32)]
    code_points = np.frombuffer(
        " ".join(["", *words, ""]).encode("utf-32-le"), np.uint32
    )
    ngram_hashes = code_points * HASH_MULTIPLIER
    within_word = np.ones(len(code_points) - 1, bool)
    for length in range(2, NGRAM_LENGTHS.stop):
        last_chars = code_points[length - 1 :]
        ngram_hashes = (ngram_hashes[:-1] + last_chars) * HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            hashes.append(ngram_hashes[within_word])
        within_word = (within_word & (last_chars != ord(" ")))[:-1]
    return np.concatenate(hashes) >> (32 - BUCKET_BITS)


def fit_quality_model(
    sample: Sample,
    dimensions: int = 8,
    epochs: int = 4,
    min_steps: int = 8000,
    rate: float = 1.0,
    seed: int = 0,
) -> SubwordModel:
    """Train the embeddings and output layer with stochastic gradient descent on the cross-entropy loss.

    Each step uses one example, and the learning rate decays linearly from ``rate`` to 0. Small samples are trained
    for extra epochs to reach ``min_steps``. With an empty sample, every text scores 0.5; with a single class, all
    scores are biased towards that class.
    """
    require_integer("dimensions", dimensions)
    require_integer("epochs", epochs)
    require_above("rate", rate)
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(
        -1 / dimensions, 1 / dimensions, (2**BUCKET_BITS, dimensions)
    ).astype(np.float32)
    output = np.zeros((dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    feature_bags = [
        _to_bag_of_features(subword_features(text)) for text in sample.texts
    ]
    effective_epochs = max(epochs, min_steps // max(len(feature_bags), 1))
    training_order = np.concatenate(
        [rng.permutation(len(feature_bags)) for _ in range(effective_epochs)]
    )

    for example_idx, learning_rate in zip(
        training_order, np.linspace(rate, 0, len(training_order), dtype=np.float32)
    ):
        buckets, frequencies = feature_bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output + bias)
        error[sample.labels[example_idx]] -= 1
        error *= learning_rate
        embeddings[buckets] = vectors - frequencies[:, None] * (output @ error)
        output -= np.outer(hidden, error)
        # Every example updates the bias, so it uses a much lower learning rate than the embeddings.
        bias -= error / 100
    return SubwordModel(embeddings, output, bias + [0, sample.prior_shift])


def score_quality(
    docs: DataFrame, model: SubwordModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1.

    Each row is scored independently on its full text. Null or blank texts are scored from the model's bias alone.
    """
    # Averaging and the output layer are both linear, so tasks need only one weight per bucket.
    bucket_weights = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    bias = float(model.bias[1] - model.bias[0])

    def predict_log_odds(text: str) -> float:
        buckets = subword_features(text)
        return bias + bucket_weights.take(buckets).sum(dtype=np.float64) / max(
            len(buckets), 1
        )

    return with_score(docs, predict_log_odds, text_col)


def _to_bag_of_features(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = np.unique(features, return_counts=True)
    return buckets.astype(np.min_scalar_type(2**BUCKET_BITS - 1)), (
        counts / max(len(features), 1)
    ).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
