"""Ancestors at any depth, and class weights when a class is missing."""

import pytest

from quarry.operators import churn, reporting


def test_forty_levels(spark):
    codes = spark.createDataFrame([(str(i), str(i - 1) if i else None) for i in range(41)], "code string, parent string")
    closure = reporting.ancestor_closure(codes)
    assert closure.where("code = '40'").count() == 40 and closure.count() == 41 * 40 // 2


def test_cycle_is_an_error(spark):
    codes = spark.createDataFrame([("a", "b"), ("b", "a")], "code string, parent string")
    with pytest.raises(ValueError):
        reporting.ancestor_closure(codes)


def test_weights_with_one_class(spark):
    rows = churn.balanced_weights(spark.createDataFrame([(1, 0), (2, 0)], "id int, churn int")).collect()
    assert [r.weight for r in rows] == [0.5, 0.5]
