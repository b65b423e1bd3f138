"""Tests that fitted weights satisfy the KKT optimality conditions of non-negative ridge regression."""

import numpy as np
import pytest
from termweave.jobs import learning
from termweave.operators.regression import fit_non_negative
from tests import odd_tables
from tests.brute_force import text
from tests.brute_force.tables import Tables


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def tables(request):
    return Tables(request.getfixturevalue(request.param))


def test_rank_weights_satisfy_kkt_conditions(spark, tables):
    def compute_match_fractions(query, vector):
        query_terms = text.get_query_terms(text.web_form(query))
        labels_by_term = [
            {label for _, label in vector.get(term, ())} for term in query_terms
        ]
        return [
            sum(label in labels for labels in labels_by_term) / max(len(query_terms), 1)
            for label in "ABC"
        ]

    labels, coefficients, multipliers = zip(
        *sorted(learning.learn_rank_weights(spark, tables.folder).collect())
    )
    features = np.array(
        [compute_match_fractions(query, doc.vector) for query, doc, *_ in tables.judged]
    )
    residuals = features @ coefficients - [pair[2] for pair in tables.judged]
    gradient = features.T @ (residuals - residuals.mean()) / len(
        residuals
    ) + 0.001 * np.array(coefficients)

    assert labels == ("A", "B", "C")
    assert min(coefficients) >= 0
    assert gradient.min() > -1e-12
    assert gradient * coefficients == pytest.approx(0, abs=1e-12)
    assert multipliers == pytest.approx(np.array(coefficients) / max(coefficients))


def test_negatively_correlated_feature_gets_zero_weight(spark):
    df = spark.range(4).selectExpr(
        "double(id % 2) AS good", "double(id div 2) AS bad", "3 * good - bad AS target"
    )
    assert fit_non_negative(
        df, ["good", "bad"], "target", penalty=0.25
    ) == pytest.approx([1.5, 0])


def test_returns_no_weights_without_judgments(spark, tmp_path):
    data_dir = odd_tables.write(spark, tmp_path, {})
    assert learning.learn_score_weights(spark, data_dir).isEmpty()
    assert learning.learn_rank_weights(spark, data_dir).isEmpty()
