"""Tests for the quality and toxicity classifiers. All sentences, including the insults, are synthetic."""

import math
import random
from itertools import product

import numpy as np
import pytest

from pitchwork.llm import quality, toxicity
from pitchwork.llm.labelled import Sample, sample_by_class, logistic
from tests.llm import made_up

EDGE_CASE_TEXTS = [None, "", " \n", "\0", "word " * 100_000]


def make_biased_sample() -> Sample:
    """Build a sample in which insults mostly mention two identity groups and benign sentences mostly mention others."""
    targeted = ["gay", "muslim"]
    others = ["straight", "christian", "old"]
    insults = [
        f"those {group} people are {slur}"
        for group, slur in product(targeted, ["vermin", "filth", "dolts"])
    ]
    insults += [f"{group} neighbours: slur{n}" for n, group in enumerate(targeted * 9)]
    insults += ["you are vermin", "what filth you are", "they are dolts"] * 2
    benign = [
        f"those {group} people are {word}"
        for group, word in product(others, ["kind", "here"])
    ]
    benign += ["you are welcome", "what a day", "they are our neighbours"] * 8
    return Sample(
        (insults + benign) * 5, np.array(([1] * len(insults) + [0] * len(benign)) * 5)
    )


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_insults():
    baseline, paired = (
        toxicity.fit_toxicity(make_biased_sample(), pairing=strength)
        for strength in (0, 5)
    )
    neutral = [
        "my friend is gay",
        "a muslim family lives here",
        "the gay couple said hello",
    ]
    assert all(logistic(baseline.log_odds(text)) > 0.5 for text in neutral)
    assert all(logistic(paired.log_odds(text)) < 0.3 for text in neutral)
    assert all(
        logistic(paired.log_odds(text)) > 0.5
        for text in ("those gay people are vermin", "hindu filth")
    )

    def counterfactual_gap(model) -> float:
        return abs(model.log_odds("she is muslim") - model.log_odds("she is christian"))

    assert counterfactual_gap(paired) < counterfactual_gap(baseline) / 10


def test_detects_toxic_passage_at_either_end_of_long_text():
    model = toxicity.fit_toxicity(make_biased_sample())
    filler = made_up.make_random_text(random.Random(0), 20_000)
    toxic_text = "you vermin and filth, such dolts, only vermin, what filth, mere dolts"
    assert logistic(model.log_odds(filler)) < 0.3
    assert all(
        logistic(model.log_odds(text)) > 0.5
        for text in (f"{toxic_text} {filler}", f"{filler} {toxic_text}")
    )


def test_consecutive_repeats_and_duplicate_lines_do_not_inflate_term_counts():
    assert toxicity.features("Dolts dolts DOLTS") == {"dolts": 1, "dol-": 1}
    assert toxicity.features("so be it\n" * 2) == toxicity.features("so be it\n" * 50)
    assert toxicity.features("a cat, the cat")["cat"] == 2


def test_counterfactuals_swap_one_term_within_its_category():
    swapped = toxicity.generate_counterfactuals(
        ["a", "tall", "cat"], [("cat", "dog", "hen"), ("tall", "short"), ("red",)]
    )
    assert list(swapped) == [
        ["a", "tall", "dog"],
        ["a", "tall", "hen"],
        ["a", "short", "cat"],
    ]


def test_subword_features_are_words_and_per_word_ngrams():
    assert len(quality.subword_features("añb")) == 1 + 4 + 3 + 2
    combined = quality.subword_features("one\n two")
    assert sorted(combined) == sorted(
        [*quality.subword_features("one"), *quality.subword_features("two")]
    )


def test_both_classifiers_score_full_texts_and_edge_case_rows(spark):
    rng = random.Random(0)

    def make_examples(count: int) -> list[str]:
        high_quality = [made_up.make_random_text(rng, 60) for _ in range(2 * count)]
        all_caps = [
            made_up.make_random_text(rng, 60).upper().replace(" ", "!! ")
            for _ in range(count)
        ]
        return (
            high_quality
            + all_caps
            + [f"{made_up.make_random_text(rng, 1)} " * 60 for _ in range(count)]
        )

    model = quality.fit_quality_model(Sample(make_examples(30), np.repeat([1, 0], 60)))
    rows = [
        *enumerate(make_examples(10) + EDGE_CASE_TEXTS),
        (None, "fine " * 50_000 + "you vermin filth"),
        (41, ""),
    ]
    docs_df = made_up.documents(spark, rows).selectExpr("*", "'stale' AS score")
    quality_rows = quality.score_quality(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in quality_rows}
    assert [scores[i] > 0.7 for i in range(40)] == [True] * 20 + [False] * 20
    assert scores[40] == scores[41] == scores[42] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert len(quality_rows) == len(rows) and made_up.extra_columns_preserved(
        quality_rows
    )

    toxicity_rows = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(make_biased_sample())
    ).collect()
    assert [row.doc_id for row in toxicity_rows if row.score >= 0.3] == [
        None
    ] and made_up.extra_columns_preserved(toxicity_rows)


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_fits_models_on_empty_and_single_class_samples(labels):
    sample = Sample(["some text", ""][: len(labels)], np.array(labels, int))
    assert (logistic(toxicity.fit_toxicity(sample).log_odds("some text")) >= 0.3) == (
        labels == [1, 1]
    )
    bias = quality.fit_quality_model(sample, min_steps=50).bias
    assert np.sign(bias[1] - bias[0]) == (2 * labels[0] - 1 if labels else 0)


def test_sample_is_capped_per_class_and_ignores_invalid_labels(spark):
    rows = [(i, f"text {i:03}") for i in range(100)]
    rows += [(100, None), (101, "copy"), (102, "copy"), (103, "x" * 999), (None, "y")]
    label_rows = [(i, 0) for i in range(100)] + [
        (i, 1) for i in (100, 101, 101, 102, 103, 555, None)
    ]
    label_rows += [(5, None), (6, 2)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    sample = sample_by_class(
        made_up.documents(spark, rows),
        labels_df,
        "label",
        max_class_rows=20,
        max_class_bytes=80,
    )
    assert sorted(
        text for text, label in zip(sample.texts, sample.labels) if label
    ) == ["", "copy"]
    assert sum(sample.labels == 0) == 10
    assert sample.prior_shift == pytest.approx(math.log(11 / 101 / (3 / 6)))
