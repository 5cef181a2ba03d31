import math

import pytest
from pyspark.sql import functions as F

from hosplink.operators import stats


def cells(spark, matrix):
    rows = []
    for i, row in enumerate(matrix):
        for j, n in enumerate(row):
            rows += [(f"r{i}", f"c{j}")] * n
    return spark.createDataFrame(rows, "a string, b string")


def test_chi_square_with_empty_cell(spark):
    r = stats.chi_square(cells(spark, [[10, 0, 5], [5, 10, 10]]), "a", "b").first()
    assert (r.n, r.dof) == (40, 2)
    assert r.statistic == pytest.approx(11.555556, abs=1e-6)
    assert r.p_value == pytest.approx(0.003096, abs=1e-6)
    assert r.significant is True


def test_chi_square_two_by_two_uses_continuity_correction(spark):
    r = stats.chi_square(cells(spark, [[10, 20], [30, 40]]), "a", "b").first()
    assert r.statistic == pytest.approx(0.446429, abs=1e-6)
    assert r.p_value == pytest.approx(0.504036, abs=1e-6)
    assert (r.dof, r.significant) == (1, False)


def test_chi_square_degenerate(spark):
    r = stats.chi_square(cells(spark, [[3, 4]]), "a", "b").first()
    assert (r.dof, r.statistic, r.p_value) == (0, 0.0, 1.0)
    empty = spark.createDataFrame([], "a string, b string")
    r = stats.chi_square(empty, "a", "b").first()
    assert r.n == 0 and r.statistic is None and r.p_value is None


def test_contingency_fills_empty_cells(spark):
    got = sorted(tuple(r) for r in stats.contingency_table(cells(spark, [[1, 0], [0, 2]]), "a", "b").collect())
    assert got == [("r0", "c0", 1), ("r0", "c1", 0), ("r1", "c0", 0), ("r1", "c1", 2)]


def groups(spark, data):
    return spark.createDataFrame([(g, float(v) if v is not None else None) for g, vs in data.items() for v in vs], "g string, v double")


def test_anova(spark):
    r = stats.anova(groups(spark, {"a": [1, 2, 3], "b": [2, 3, 4], "c": [5, 6, 7]}), "g", "v").first()
    assert (r.groups, r.n, r.df_between, r.df_within) == (3, 9, 2, 6)
    assert r.f_stat == pytest.approx(13.0)
    assert r.p_value == pytest.approx(0.006592, abs=1e-6)


def test_anova_without_spread(spark):
    r = stats.anova(groups(spark, {"a": [1, 1], "b": [2, 2]}), "g", "v").first()
    assert math.isinf(r.f_stat) and r.p_value == 0.0
    r = stats.anova(groups(spark, {"a": [1, 1], "b": [1, 1]}), "g", "v").first()
    assert r.f_stat is None and r.p_value is None and r.significant is None
    r = stats.anova(groups(spark, {"a": [1, 2, 3]}), "g", "v").first()
    assert r.f_stat is None


def test_pearson_and_fit(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0), (6.0, None)], "x double, y double")
    r = stats.pearson(df, "x", "y").first()
    assert r.n == 5 and r.r == pytest.approx(0.774597, abs=1e-6) and r.p_value == pytest.approx(0.124027, abs=1e-6)
    assert (r.strength, r.direction, r.significant) == ("매우 강한", "양(+)", False)
    f = stats.linear_fit(df, "x", "y").first()
    assert f.slope == pytest.approx(0.6) and f.intercept == pytest.approx(2.2)


def test_pearson_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    r = stats.pearson(df, "x", "y").first()
    assert r.r is None and r.p_value is None and r.strength is None and r.direction is None


def test_box_summary(spark):
    df = groups(spark, {"a": [1, 2, 3, 4, 5, 6, 7, 8, 100], "b": [5]})
    got = {r.g: tuple(r)[1:] for r in stats.box_summary(df, "g", "v").collect()}
    assert got["a"] == (9, 3.0, 5.0, 7.0, 1.0, 8.0, 1)
    assert got["b"] == (1, 5.0, 5.0, 5.0, 5.0, 5.0, 0)


def test_anova_of_equal_values_has_no_statistic(spark):
    rows = [(g, 0.1) for g in "aaabbbbbccccccc"]
    r = stats.anova(spark.createDataFrame(rows, "g string, v double"), "g", "v").first()
    assert r.f_stat is None and r.p_value is None
