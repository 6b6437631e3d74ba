"""Summary reports of the models against the predictions they sum up."""

import numpy as np
import pytest
from touchline.plans import reports


@pytest.fixture(scope="module")
def feed(data_root):
    return str(data_root / "sf0.001")


def test_model_comparison_agrees_with_each_model(spark, feed):
    got = {(r.model, r.split): (r.f1, r.accuracy) for r in reports.compare_classifiers(spark, feed).collect()}
    assert len(got) == 6
    for r in reports.classification_metrics(spark, feed).collect():
        assert got["logistic_regression", r.split] == pytest.approx((r.f1, r.accuracy))
