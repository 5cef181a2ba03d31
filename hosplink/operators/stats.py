"""Hypothesis tests as grouped aggregates: chi-square, one-way ANOVA, Pearson, box summary.

Each test reduces its input to a few sums on Spark (partial aggregation on every partition, one
small shuffle), then derives the statistic and p-value from those sums as column expressions. Tests
of one kind over many pairs of columns share one scan and one set of sums.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import chi_square_upper_tail, f_upper_tail, t_two_sided_from_r
from ..functions.labels import correlation_direction, correlation_strength, is_significant
from .quantiles import order_statistics


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a value in every one of ``columns``."""
    return df.na.drop(how="any", subset=columns)


def contingency_table(df: DataFrame, a: str, b: str, observed: str = "observed") -> DataFrame:
    """Two-way counts over rows where both values are non-NULL; empty cells count 0.

    Cells are all pairs of the distinct ``a`` and ``b`` values present. Counting is a grouped
    aggregate; the grid is built from the two value sets.
    """
    rows = drop_missing(df, [a, b])
    counts = rows.groupBy(a, b).agg(F.count(F.lit(1)).alias(observed))
    sets = counts.agg(F.collect_set(a).alias("_as"), F.collect_set(b).alias("_bs"))
    grid = sets.select(F.explode("_as").alias(a), "_bs").select(a, F.explode("_bs").alias(b))
    return grid.join(counts, on=[a, b], how="left").select(
        a, b, F.coalesce(F.col(observed), F.lit(0)).cast("bigint").alias(observed)
    )


def chi_square_cells(cells: DataFrame, a: str, b: str, observed: str = "observed") -> DataFrame:
    """Expected counts and per-cell terms of the independence test over dense cells.

    Adds ``expected = row total * column total / n``, ``dof`` and ``contribution``; at one
    degree of freedom the term uses Yates' correction ``max(0, |O - E| - 0.5)``.
    """
    whole = Window.partitionBy(F.lit(1))
    o = F.col(observed).cast("double")
    with_margins = (
        cells.withColumn("_row", F.sum(observed).over(Window.partitionBy(a)))
        .withColumn("_col", F.sum(observed).over(Window.partitionBy(b)))
        .withColumn("_n", F.sum(observed).over(whole))
        .withColumn("_rows", F.size(F.collect_set(a).over(whole)))
        .withColumn("_cols", F.size(F.collect_set(b).over(whole)))
    )
    expected = F.col("_row").cast("double") * F.col("_col").cast("double") / F.col("_n").cast("double")
    dof = ((F.col("_rows") - 1) * (F.col("_cols") - 1)).cast("bigint")
    diff = F.abs(o - F.col("expected"))
    d = F.when(F.col("dof") == 1, F.greatest(diff - F.lit(0.5), F.lit(0.0))).otherwise(diff)
    return (
        with_margins.withColumn("expected", expected)
        .withColumn("dof", dof)
        .withColumn("contribution", F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(d * d / F.col("expected")))
        .drop("_row", "_col", "_n", "_rows", "_cols")
    )


def chi_squares(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Chi-square tests of independence of pairs of categorical columns, all from one scan.

    One row for each pair, numbered from 0 in ``test``: ``n, statistic, dof, p_value, significant``.
    Rows missing either value are dropped; with no rows, ``n`` is 0 and the rest NULL; at zero
    degrees of freedom the statistic is 0 and p is 1.

    Only cells with rows are built. With row and column totals R and C, the sum of (O - E)^2 / E over
    all cells, empty ones included, is n * (sum of O^2 / (R * C) - 1). The sums of O / R and O / C
    count the values of either column. In a two-by-two table O - E is the same in all cells but for
    its sign, so any cell gives the corrected statistic.
    """
    values = [
        F.struct(F.lit(i).alias("test"), F.col(a).cast("string").alias("_a"), F.col(b).cast("string").alias("_b"))
        for i, (a, b) in enumerate(pairs)
    ]
    rows = df.select(F.explode(F.array(*values)).alias("_v")).select("_v.*").where("_a IS NOT NULL AND _b IS NOT NULL")
    cells = rows.groupBy("test", "_a", "_b").agg(F.count("*").cast("double").alias("_o"))
    cells = cells.withColumn("_r", F.sum("_o").over(Window.partitionBy("test", "_a")))
    cells = cells.withColumn("_c", F.sum("_o").over(Window.partitionBy("test", "_b")))
    sums = cells.groupBy("test").agg(
        F.sum("_o").alias("_n"),
        F.sum(F.col("_o") * F.col("_o") / (F.col("_r") * F.col("_c"))).alias("_s"),
        ((F.round(F.sum(F.col("_o") / F.col("_r"))) - 1) * (F.round(F.sum(F.col("_o") / F.col("_c"))) - 1)).alias("_dof"),
        F.max(F.struct("_o", "_r", "_c")).alias("_cell"),
    )
    n, o, r, c = F.col("_n"), F.col("_cell._o"), F.col("_cell._r"), F.col("_cell._c")
    apart = F.greatest(F.abs(o - r * c / n) - F.lit(0.5), F.lit(0.0))
    corrected = apart * apart * n * n * n / (r * (n - r) * c * (n - c))
    statistic = F.when(F.col("_dof") == 0, 0.0).when(F.col("_dof") == 1, corrected).otherwise(F.greatest(n * (F.col("_s") - 1), F.lit(0.0)))
    tests = df.sparkSession.createDataFrame([(i,) for i in range(len(pairs))], "test int")
    found = tests.join(sums.select("test", "_n", statistic.alias("statistic"), F.col("_dof").cast("bigint").alias("dof")), "test", "left")
    return found.select(
        "test",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n"),
        "statistic",
        "dof",
        chi_square_upper_tail(F.col("statistic"), F.col("dof")).alias("p_value"),
    ).withColumn("significant", is_significant(F.col("p_value")))


def chi_square(df: DataFrame, a: str, b: str) -> DataFrame:
    """``chi_squares`` of one pair of columns; one row."""
    return chi_squares(df, [(a, b)]).drop("test")


def anovas(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """One-way ANOVA of a value across groups, for ``(group, value)`` pairs of columns in one scan.

    One row for each pair, numbered from 0 in ``test``: ``groups, n, f_stat, df_between, df_within,
    p_value, significant``. Group sums come from one grouped aggregate (``var_pop`` is computed with
    a stable update); the between and within sums of squares then come from the few group rows.
    """
    values = [
        F.struct(F.lit(i).alias("test"), F.col(g).cast("string").alias("_g"), F.col(v).cast("double").alias("_v"))
        for i, (g, v) in enumerate(pairs)
    ]
    rows = df.select(F.explode(F.array(*values)).alias("_x")).select("_x.*").where("_g IS NOT NULL AND _v IS NOT NULL")
    groups = rows.groupBy("test", "_g").agg(
        F.count("*").alias("_ng"),
        F.avg("_v").alias("_mg"),
        F.var_pop("_v").alias("_vg"),
        F.min("_v").alias("_low"),
        F.max("_v").alias("_high"),
    )
    whole = Window.partitionBy("test")
    groups = groups.withColumn("_m", F.sum(F.col("_ng") * F.col("_mg")).over(whole) / F.sum("_ng").over(whole))
    sums = groups.groupBy("test").agg(
        F.count("*").alias("_groups"),
        F.sum("_ng").alias("_n"),
        F.sum(F.col("_ng") * (F.col("_mg") - F.col("_m")) * (F.col("_mg") - F.col("_m"))).alias("_ssb"),
        F.sum(F.col("_ng") * F.col("_vg")).alias("_ssw"),
        (F.max("_high") != F.min("_low")).alias("_differ"),
    )
    tests = df.sparkSession.createDataFrame([(i,) for i in range(len(pairs))], "test int").join(sums, "test", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    agg = tests.select("test", count("_groups").alias("groups"), count("_n").alias("n"), "_ssb", "_ssw", "_differ")
    dfb = F.col("groups") - 1
    dfw = F.col("n") - F.col("groups")
    valid = (F.col("groups") >= 2) & (dfw > 0)
    zero_within = F.col("_ssw") == 0
    f_stat = (
        F.when(~valid, F.lit(None).cast("double"))
        .when(zero_within & F.col("_differ"), F.lit(float("inf")))
        .when(zero_within, F.lit(None).cast("double"))
        .otherwise((F.col("_ssb") / dfb) / (F.col("_ssw") / dfw))
    )
    out = agg.select(
        "test",
        "groups",
        "n",
        f_stat.alias("f_stat"),
        F.when(F.col("groups") > 0, dfb).cast("bigint").alias("df_between"),
        F.when(F.col("groups") > 0, dfw).cast("bigint").alias("df_within"),
    )
    p = (
        F.when(F.col("f_stat").isNull(), F.lit(None).cast("double"))
        .when(F.col("f_stat") == F.lit(float("inf")), F.lit(0.0))
        .otherwise(f_upper_tail(F.col("f_stat"), F.col("df_between"), F.col("df_within")))
    )
    return out.withColumn("p_value", p).withColumn("significant", is_significant(F.col("p_value")))


def anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """``anovas`` of one pair of columns; one row."""
    return anovas(df, [(group, value)]).drop("test")


def _pair_sums(df, x: str, y: str) -> DataFrame:
    """Sums over complete pairs, of a DataFrame or of each of its groups."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(
        F.regr_count(yd, xd).cast("bigint").alias("n"),
        F.regr_sxx(yd, xd).alias("sxx"),
        F.regr_syy(yd, xd).alias("syy"),
        F.regr_sxy(yd, xd).alias("sxy"),
        F.regr_avgx(yd, xd).alias("mx"),
        F.regr_avgy(yd, xd).alias("my"),
    )


def pearsons(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson r over complete pairs with two-sided p, strength and direction, for pairs of numeric
    columns in one scan; one row for each pair, numbered from 0 in ``test``.

    r is NULL (and so are the labels) when fewer than two pairs remain or either variable is
    constant; it is clamped to [-1, 1] against rounding.
    """
    values = [
        F.struct(F.lit(i).alias("test"), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
        for i, (x, y) in enumerate(pairs)
    ]
    sums = _pair_sums(df.select(F.explode(F.array(*values)).alias("_v")).select("_v.*").groupBy("test"), "_x", "_y")
    s = df.sparkSession.createDataFrame([(i,) for i in range(len(pairs))], "test int").join(sums, "test", "left")
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(
        defined,
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))),
    )
    out = s.select("test", F.coalesce("n", F.lit(0)).alias("n"), r.alias("r"))
    p = F.when(F.col("r").isNotNull(), t_two_sided_from_r(F.col("r"), F.col("n")))
    return out.select(
        "test",
        "n",
        "r",
        p.alias("p_value"),
        correlation_strength(F.col("r")).alias("strength"),
        correlation_direction(F.col("r")).alias("direction"),
    ).withColumn("significant", is_significant(F.col("p_value")))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """``pearsons`` of one pair of columns; one row."""
    return pearsons(df, [(x, y)]).drop("test")


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x over complete pairs: ``n, slope, intercept``; one row."""
    s = _pair_sums(df, x, y)
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(defined, F.col("sxy") / F.col("sxx"))
    return s.select("n", slope.alias("slope"), "mx", "my", defined.alias("_defined")).select(
        "n", "slope", F.when(F.col("_defined"), F.col("my") - F.col("slope") * F.col("mx")).alias("intercept")
    )


QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))


def box_summary(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, interpolated quartiles, whiskers within 1.5 IQR and the outlier count.

    Quartiles come from the distributed order statistics, so one large group never sits in a
    single percentile buffer; whiskers and outliers are a grouped aggregate over the values
    joined with their group's quartiles (one row per group).
    """
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        group, F.col(value).cast("double").alias("_v")
    )
    stats = order_statistics(rows, group, "_v", QUARTILES)
    quart = stats.groupBy(group).agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("p_index") == i, F.col("quantile"))).alias(nm) for i, nm in enumerate(["q1", "median", "q3"])],
    )
    quart = quart.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lo", F.col("q1") - F.lit(1.5) * F.col("_iqr")
    ).withColumn("_hi", F.col("q3") + F.lit(1.5) * F.col("_iqr"))
    v = F.col("_v")
    whiskers = rows.join(quart.select(group, "_lo", "_hi"), on=group).groupBy(group).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("_out_fence"),
    )
    out = quart.join(whiskers, on=group)
    # Values outside the fences are exactly those beyond the whiskers.
    return out.select(
        group,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("_out_fence").cast("bigint").alias("outliers"),
    )
