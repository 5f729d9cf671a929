import numpy as np
import pytest

from cognilake.operators.reliability import icc_agreement, robust_distance


def _icc_anova(x, y):
    data = np.column_stack([x, y])
    n, k = data.shape
    grand = data.mean()
    msr = k * ((data.mean(1) - grand) ** 2).sum() / (n - 1)
    msc = n * ((data.mean(0) - grand) ** 2).sum() / (k - 1)
    sse = ((data - data.mean(1, keepdims=True) - data.mean(0, keepdims=True) + grand) ** 2).sum()
    mse = sse / ((n - 1) * (k - 1))
    return (msr - mse) / (msr + (k - 1) * mse + k * (msc - mse) / n)


def test_icc_matches_two_way_anova_definition(spark):
    rng = np.random.default_rng(2)
    t = rng.normal(50, 10, 40)
    r = t * 0.8 + rng.normal(5, 4, 40)
    rows = [(i, "G", "idx", float(a), float(b)) for i, (a, b) in enumerate(zip(t, r))]
    df = spark.createDataFrame(rows, "user_id long, game_name_abbr string, index_name string, test double, retest double")
    got = icc_agreement(df).collect()[0]
    assert got.n_obs == 40
    assert got.icc == pytest.approx(_icc_anova(t, r))
    assert got.r == pytest.approx(np.corrcoef(t, r)[0, 1])


def test_robust_distance_flags_the_planted_outlier(spark):
    rng = np.random.default_rng(4)
    t = rng.normal(0, 1, 200)
    r = t + rng.normal(0, 0.3, 200)
    rows = [(i, "G", "idx", float(a), float(b)) for i, (a, b) in enumerate(zip(t, r))]
    rows.append((999, "G", "idx", 3.0, -3.0))
    rows.append((1000, "G", "idx", None, 1.0))
    df = spark.createDataFrame(rows, "user_id long, game_name_abbr string, index_name string, test double, retest double")
    out = {row.user_id: row for row in robust_distance(df).collect()}
    assert 1000 not in out
    assert out[999].is_outlier
    assert sum(row.is_outlier for row in out.values()) <= 3
