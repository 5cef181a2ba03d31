"""Penalised logistic regression, solved exactly from sums over the rows.

Each Newton step needs the gradient and curvature of the loss at the current weights. Both are sums,
which Spark adds up for each category; the driver gets one row a category and solves for the next
weights. A category's own feature is 1 on its rows and 0 elsewhere, so the sums of its rows are all that
the curvature needs, and no row is widened to one column a category.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written

STEPS = 100
PRECISION = 1e-9  # largest change of a weight in the last step


def logistic_weights(df: DataFrame, label: str, numbers: list[str], category: str, penalty: float) -> dict[str, float]:
    """Weights of the standardised features that best tell ``label`` 1 from 0.

    Features are the columns ``numbers`` and, for each value of ``category``, ``category=value``. Each
    is centred on its mean and divided by its population standard deviation; a constant one has
    weight 0. The weights and an intercept minimise the mean log loss plus ``penalty`` times the sum
    of squared weights. Where all labels are equal every weight is 0; without rows there are none.
    NULL may stand in no column.
    """
    rows = written(df.select(label, *numbers, category), "rows")
    stats = [f(F.col(c)) for c in numbers for f in (F.avg, F.stddev_pop)]
    whole = rows.agg(F.count("*"), F.avg(label), *stats).first()
    n, share = whole[0], whole[1]
    if not n:
        return {}
    mean, spread = np.array(whole[2::2], float), np.array(whole[3::2], float)
    counts = {r[0]: r[1] for r in rows.groupBy(category).count().collect()}
    names = sorted(counts)
    features = [*numbers, *[f"{category}={c}" for c in names]]
    if share in (0, 1):
        return dict.fromkeys(features, 0.0)

    # Sums are taken over 1, the scaled numbers and the 0/1 features; ``scale`` turns them into sums
    # over 1 and the standardised features.
    k = len(numbers)
    of = np.array([counts[c] for c in names]) / n
    deviation = np.sqrt(of * (1 - of))
    scale = np.eye(1 + k + len(names))
    at = np.arange(1 + k, len(scale))
    varies = np.r_[True, spread > 0, deviation > 0]
    scale[at, at] = 1 / np.where(deviation > 0, deviation, 1)
    scale[0, at] = -of * scale[at, at]
    scale = scale[:, varies]
    pull = np.r_[0.0, np.full(scale.shape[1] - 1, 2 * penalty)]

    z = [(F.col(c) - F.lit(float(m))) / F.lit(float(s) if s > 0 else 1.0) for c, m, s in zip(numbers, mean, spread, strict=True)]
    scaled = rows.select(category, F.col(label).alias("_y"), *[x.alias(f"_z{i}") for i, x in enumerate(z)])
    inputs = [F.lit(1.0), *[F.col(f"_z{i}") for i in range(k)]]

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The loss at ``weights``, its gradient and its curvature."""
        raw = scale @ weights
        shift = rows.sparkSession.createDataFrame([(c, float(w)) for c, w in zip(names, raw[at], strict=True)], "_of string, _shift double")
        margin = F.col("_shift") + sum((x * F.lit(float(w)) for x, w in zip(inputs, raw, strict=False)), F.lit(0.0))
        told = scaled.join(shift, F.col(category) == F.col("_of")).withColumn("_m", margin)
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_m")))
        told = told.withColumns({"_off": p - F.col("_y"), "_w": p * (F.lit(1.0) - p)})
        m = F.col("_m")
        loss = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m))) - F.col("_y") * m
        pairs = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
        found = told.groupBy("_of").agg(
            F.sum(loss), *[F.sum(F.col("_off") * x) for x in inputs], *[F.sum(F.col("_w") * inputs[i] * inputs[j]) for i, j in pairs]
        )
        by_name = {r[0]: np.array(r[1:], float) for r in found.collect()}
        table = np.array([by_name[c] for c in names])
        slope = np.r_[table[:, 1 : k + 2].sum(0), table[:, 1]]
        curve = np.zeros((len(scale), len(scale)))
        for (i, j), s in zip(pairs, table[:, k + 2 :].sum(0), strict=True):
            curve[i, j] = curve[j, i] = s
        # The first pairs are those of 1 with each input: what a category shares with them.
        curve[at, : k + 1] = table[:, k + 2 : 2 * k + 3]
        curve[: k + 1, at] = curve[at, : k + 1].T
        curve[at, at] = table[:, k + 2]
        total = table[:, 0].sum() / n + 0.5 * (pull * weights**2).sum()
        return total, scale.T @ slope / n + pull * weights, scale.T @ curve @ scale / n + np.diag(pull)

    weights = np.zeros(scale.shape[1])
    weights[0] = np.log(share / (1 - share))
    loss, slope, curve = sums(weights)
    for _ in range(STEPS):
        step = np.linalg.solve(curve, slope)
        while True:
            after = sums(weights - step)
            if after[0] <= loss + 1e-12 or np.abs(step).max() < PRECISION:
                break
            step /= 2
        weights, (loss, slope, curve) = weights - step, after
        if np.abs(step).max() < PRECISION:
            break
    full = np.zeros(len(scale))
    full[varies] = weights
    return dict(zip(features, full[1:].tolist(), strict=True))
