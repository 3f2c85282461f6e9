import numpy as np
import pytest

from ledgerlens.functions.quantiles import approx_quantile, exact_quantile


@pytest.mark.parametrize("values", [
    [1.0],
    [1.0, 2.0],
    [5.0, 5.0, 5.0, 5.0],
    [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0],
    list(np.random.default_rng(7).integers(0, 50, 3000).astype(float)),
    list(np.random.default_rng(8).normal(0, 1e6, 5000)),
])
@pytest.mark.parametrize("q", [0.5, 0.75])
def test_exact_quantile_matches_numpy_linear(spark, values, q):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = exact_quantile(df, "v", q, accuracy=100).first()["quantile"]
    assert got == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-9)


def test_exact_quantile_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantile(df, "v", 0.5).first()["quantile"] is None


def test_approx_quantile_rank_error_is_bounded(spark):
    values = np.random.default_rng(3).uniform(0, 1, 20000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = approx_quantile(df, "v", 0.75, accuracy=1000).first()["quantile"]
    rank = (values < got).sum()
    assert abs(rank - 0.75 * len(values)) <= 0.01 * len(values)
