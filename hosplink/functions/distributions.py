"""Tail probabilities of the chi-square, F and t distributions as JVM expressions.

Spark ships Apache Commons Math; ``reflect`` calls its regularized gamma and beta functions, so
p-values stay lazy column expressions evaluated on executors, with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x), the regularized upper incomplete gamma function; NULL for NULL input."""
    call = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), a.cast("double"), x.cast("double"))
    return F.when(a.isNotNull() & x.isNotNull(), call.cast("double"))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularized incomplete beta function; NULL for NULL input."""
    call = F.reflect(
        F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"), b.cast("double")
    )
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))


def chi_square_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for X chi-square with dof degrees of freedom; 1 when dof is 0."""
    return F.when(dof == 0, F.lit(1.0)).otherwise(
        regularized_gamma_q(dof / F.lit(2.0), statistic / F.lit(2.0))
    )


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(X >= f) for X with an F(d1, d2) distribution, via I_x(d2/2, d1/2)."""
    x = d2 / (d2 + d1 * f)
    return regularized_beta(x, d2 / F.lit(2.0), d1 / F.lit(2.0))


def t_two_sided_from_r(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson r over n pairs: I_x((n-2)/2, 1/2) at x = 1 - r^2."""
    return F.when(n == 2, F.lit(1.0)).otherwise(
        regularized_beta(F.lit(1.0) - r * r, (n - F.lit(2)) / F.lit(2.0), F.lit(0.5))
    )
