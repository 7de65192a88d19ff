"""Test the factorisation machine against its pairwise formula, and its accuracy on held-out documents."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from airtally.llm import jobs
from airtally.llm.quality import (
    Features,
    fit,
    compute_logits,
    score_quality,
    train_quality,
)
from airtally.llm.text import RaggedArray, sizes_to_offsets
from tests.llm.support import (
    make_df,
    sort_rows,
    get_plan_operators,
    random_words,
    with_conflicting_columns,
)

SCHEMA = "text string, label int, kind string"


def make_synthetic_examples() -> list[tuple]:
    rng = Random(3)
    positives = [(" ".join(random_words(rng, 60)) + ".", 1, "page") for _ in range(30)]
    negatives = [("BUY!!! $$$ " * rng.randrange(5, 50), 0, None) for _ in range(30)]
    return [
        *positives,
        *negatives,
        (None, 0, None),
        ("", 0, "page"),
        ("unlabelled", None, "page"),
        ("mislabelled", 7, "page"),
    ]


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(4, 9))
    feature_ids = np.array([0, 3, 8, 5, 2, 1, 3])
    values = rng.normal(size=7)
    features = Features(RaggedArray(feature_ids, sizes_to_offsets([4, 1, 2])), values)
    expected = [
        0.5
        + sum(parameters[0, feature_ids[i]] * values[i] for i in positions)
        + sum(
            parameters[1:, feature_ids[i]]
            @ parameters[1:, feature_ids[j]]
            * values[i]
            * values[j]
            for i, j in combinations(positions, 2)
        )
        for positions in (range(4), range(4, 5), range(5, 7))
    ]
    assert compute_logits(0.5, parameters, features)[0] == pytest.approx(expected)


def test_interaction_terms_fit_linearly_inseparable_labels():
    pairs = np.array([(0, 2), (0, 3), (1, 2), (1, 3)] * 50)
    labels = np.array([1, 0, 0, 1] * 50)
    features = Features(
        RaggedArray(pairs.ravel(), sizes_to_offsets([2] * 200)),
        np.ones(400, np.float32),
    )
    logits = compute_logits(
        *fit(features, labels, size=4, rank=2, penalty=0.5), features
    )[0]
    assert (logits * (2 * labels - 1) > 2).all()


def test_scores_edge_case_rows_using_only_text_and_metadata(spark, capsys):
    model = train_quality(
        with_conflicting_columns(make_df(spark, make_synthetic_examples(), SCHEMA)),
        ["kind"],
    )
    clean_text = " ".join(random_words(Random(9), 60)) + "."
    rows = [
        (1, clean_text, "page"),
        (1, clean_text, "page"),
        (None, clean_text, "page"),
        (2, clean_text + " BUY!!! $$$" * 200_000, None),
    ]
    docs = make_df(
        spark,
        [*rows, (3, None, "new"), (4, "", "new"), (5, "\n", None)],
        "doc_id long, text string, kind string",
    )
    scored_df = score_quality(
        with_conflicting_columns(docs, "predicted"), model, ["kind"]
    )
    ids, scores, predictions = zip(
        *sort_rows(scored_df.select("doc_id", "score", "predicted").collect())
    )
    assert ids == (None, 1, 1, 2, 3, 4, 5) and predictions[:4] == (1, 1, 1, 0)
    assert (
        scores[0] == scores[1] == scores[2]
        and scores[4] == scores[5]
        and all(0 <= score <= 1 for score in scores)
    )
    assert get_plan_operators(scored_df, capsys).count("ArrowEvalPython") == 1


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    rows = make_synthetic_examples()
    model, reordered_model = (
        train_quality(make_df(spark, examples, SCHEMA), max_rows=6)
        for examples in (rows, rows[::-1] + rows[:20])
    )
    assert np.array_equal(model.parameters, reordered_model.parameters)
    assert 0 < np.count_nonzero(model.parameters[0]) < 6 * 60 + 20


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_quality(make_df(spark, [], SCHEMA))
    assert score_quality(make_df(spark, [(1, "any text")]), model).first().score == 0.5
    assert score_quality(make_df(spark, []), model).collect() == []


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    ground_truth_df = jobs.read_table(spark, sample_dir, "labels")
    predictions = (
        jobs.quality_scores(spark, sample_dir)
        .join(ground_truth_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (predictions.predicted == (predictions.score >= 0.3)).all()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
