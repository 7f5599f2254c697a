"""Tests for the quality and toxicity classifiers. All text, including the toxic examples, is synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.factorization import FactorizationMachine, SparseRows
from tallyhouse.llm.quality import (
    RATIO_FEATURES,
    SIZE_FEATURES,
    QualityModel,
    score_quality,
    with_statistics,
)
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.runtime import small_table
from tests.llm.corpus import (
    collect_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import force_large_table_plans

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def run_classifier(kind: str, docs_df, labels_df):
    return (
        score_quality(docs_df, labels_df)
        if kind == "quality"
        else ToxicityModel.fit(docs_df, labels_df).score(docs_df)
    )


def test_text_statistics_match_hand_computed_values(spark):
    (row,) = with_statistics(
        documents(spark, [(1, "Ab cd 12, ab\ncd 12, $long")])
    ).collect()
    sizes = np.expm1(row.statistics[: len(SIZE_FEATURES)])
    ratios = np.sin(row.statistics[len(SIZE_FEATURES) :]) ** 2
    expected = {"words": 7, "bytes_per_word": 19 / 7, "words_per_line": 3.5}
    expected |= {
        "capitals": 1 / 19,
        "digits": 4 / 19,
        "symbols": 1 / 19,
        "sentence_marks": 2 / 19,
    }
    expected |= {
        "short_words": 6 / 7,
        "commonest_word": 2 / 7,
        "repeated_words": 3 / 7,
        "repeated_trigrams": 1 / 7,
    }
    assert dict(
        zip(SIZE_FEATURES + RATIO_FEATURES, [*sizes, *ratios])
    ) == pytest.approx(expected, rel=1e-5)


def test_quality_score_matches_regularized_qda_posterior(spark):
    rng = np.random.default_rng(0)
    n_features = len(SIZE_FEATURES + RATIO_FEATURES)
    labels = (rng.random(600) < 0.7).astype(int)
    # The classes differ only in variance, so a linear classifier cannot separate them.
    points = (
        (rng.normal(size=(600, n_features)) * np.where(labels, 1, 2.5)[:, None])
        .astype(np.float32)
        .astype(float)
    )
    rows = zip(range(600), points.tolist(), labels.tolist())
    train_df = small_table(
        spark, rows, "number int, statistics array<float>, label int"
    )
    model = QualityModel.fit(train_df.repartition(3), pooling=0.2, shrinkage=0.1)
    scores = np.array([row[0] for row in train_df.select(model.score()).collect()])

    class_covs = [np.cov(points[labels == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(class_covs, axis=0, weights=np.bincount(labels))
    densities = []
    for label in (0, 1):
        covariance = 0.9 * (0.8 * class_covs[label] + 0.2 * pooled_cov) + 0.1 * np.diag(
            pooled_cov.diagonal()
        )
        centred = points - points[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            ((labels == label).sum() + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert scores == pytest.approx(densities[1] / sum(densities))
    assert ((scores > 0.5) == labels).mean() > 0.9


def test_out_of_distribution_junk_gets_low_quality_score(spark):
    train_rows = [
        (i, generate_text(i, 50 + 9 * i) if i % 2 else f"BUY{i}!! NOW!! " * 40)
        for i in range(80)
    ]
    test_rows = [
        (100, generate_text(100, 300)),
        (101, "a" * 10_000),
        (102, " ".join(map(str, range(1000, 1300)))),
    ]
    labels_df = documents(
        spark, [(i, i % 2, None) for i, _ in train_rows], LABEL_SCHEMA
    )
    scored_df = score_quality(
        documents(spark, train_rows + test_rows), labels_df
    ).filter("doc_id >= 100")
    assert {row.doc_id: round(row.score) for row in scored_df.collect()} == {
        100: 1,
        101: 0,
        102: 0,
    }


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    rows = SparseRows(np.array([0, 3, 3, 5]), np.array([0, 2, 4, 1, 2]), rng.random(5))
    labels = np.array([1, 0, 0])
    for row_index, log_odds in enumerate(model.log_odds(rows)):
        entries = list(zip(*rows.take(np.array([row_index]))[1:]))
        interactions = sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert log_odds == pytest.approx(
            model.bias[0] + sum(model.weights[i] * x for i, x in entries) + interactions
        )

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * model.log_odds(rows)).mean()

    for params, gradient in zip(
        (model.bias, model.weights, model.factors), model.gradients(rows, labels)
    ):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_word_interactions_that_linear_model_misses(spark):
    # Each word is equally frequent in both classes, so only word pairs predict the label.
    pairs = {
        ("rotten", "Martians"): 1,
        ("rotten", "apples"): 0,
        ("burn", "robots"): 1,
        ("burn", "candles"): 0,
    }
    pairs |= {
        ("greet", "Martians"): 0,
        ("greet", "candles"): 1,
        ("oil", "robots"): 0,
        ("oil", "apples"): 1,
    }
    cases = list(pairs.items()) * 120
    docs_df = documents(
        spark,
        [(i, f"{a} {generate_text(i, 6)} {b}") for i, ((a, b), _) in enumerate(cases)],
    )
    labels_df = documents(
        spark,
        [(i, None, toxic) for i, (_, toxic) in enumerate(cases[:800])],
        LABEL_SCHEMA,
    )

    def compute_holdout_accuracy(rank: int) -> float:
        scored_rows = (
            ToxicityModel.fit(docs_df, labels_df, rank=rank)
            .score(docs_df.filter("doc_id >= 800"))
            .collect()
        )
        return np.mean(
            [(row.score >= 0.7) == cases[row.doc_id][1] for row in scored_rows]
        )

    assert compute_holdout_accuracy(rank=4) > 0.95
    assert compute_holdout_accuracy(rank=0) < 0.7


def test_model_fit_on_capped_sample_drops_toxic_rows_and_is_deterministic(spark):
    rows = [
        (i, generate_text(i, 40) + " you utter nitwit" * (i % 5 == 0))
        for i in range(400)
    ]
    docs_df = documents(spark, rows)
    labels_df = documents(
        spark, [(i, 1, int(i % 5 == 0)) for i in range(9000)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(docs_df, labels_df, max_examples=150)
    assert collect_row_multiset(model.drop_toxic(docs_df, 0.7)) == collect_row_multiset(
        docs_df.filter("doc_id % 5 > 0")
    )
    with force_large_table_plans(spark):
        refit_model = ToxicityModel.fit(
            docs_df.repartition(5), labels_df, max_examples=150
        )
    assert np.array_equal(refit_model.machine.factors, model.machine.factors)


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_edge_case_rows_and_labels_yield_one_score_per_row(spark, kind):
    labels = [(1, 1, 1), (1, 1, 1), (2, 0, 0), (3, None, None)]
    labels += [(5, 0, 0), (5, 1, 1), (6, 7, 7), (7, 0, 0), (None, 1, 1)]
    scored_rows = run_classifier(
        kind,
        documents(spark, make_edge_case_rows()),
        documents(spark, labels, LABEL_SCHEMA),
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        i for i, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    score_by_id = {row.doc_id: row.score for row in scored_rows}
    assert (
        score_by_id[2] == score_by_id[3] == score_by_id[4]
        and score_by_id[1] == score_by_id[2**63 - 2]
    )


@pytest.mark.parametrize("kind", ["quality", "toxic"])
@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(5, 1, 1), (6, 1, 1)], 0.75)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, kind, labels, expected
):
    scored_rows = run_classifier(
        kind,
        documents(spark, make_edge_case_rows(100)),
        documents(spark, labels, LABEL_SCHEMA),
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [expected] * len(make_edge_case_rows(0))
    )
