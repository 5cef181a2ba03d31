"""Fixed labels of the grading and the test read-outs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFM segment labels, best first, with the lowest total score of each band.
SEGMENT_BANDS: tuple[tuple[str, int], ...] = (
    ("VIP (최우수)", 13),
    ("Loyal (우수)", 9),
    ("Potential (잠재)", 5),
    ("Risk (이탈위험)", 0),
)
SEGMENTS: tuple[str, ...] = tuple(label for label, _ in SEGMENT_BANDS)

# Former subjective grades, best first.
OLD_GRADES: tuple[str, ...] = ("A", "B", "C", "D")

# Correlation strength by |r|: label and the bound |r| must exceed; the last is the rest.
STRENGTH_BANDS: tuple[tuple[str, float], ...] = (
    ("매우 강한", 0.7),
    ("강한", 0.5),
    ("뚜렷한", 0.3),
)
WEAK = "약한"
POSITIVE = "양(+)"
NEGATIVE = "음(-)"

SIGNIFICANCE_LEVEL = 0.05


def segment_label(score: Column) -> Column:
    """Segment of an RFM total: 13+ VIP, 9+ Loyal, 5+ Potential, else Risk; NULL stays NULL."""
    expr = None
    for label, low in SEGMENT_BANDS[:-1]:
        expr = F.when(score >= low, label) if expr is None else expr.when(score >= low, label)
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(SEGMENT_BANDS[-1][0])
    )


def segment_rank(segment: Column) -> Column:
    """1 for VIP down to 4 for Risk; NULL for anything else."""
    expr = None
    for i, label in enumerate(SEGMENTS, start=1):
        expr = F.when(segment == label, i) if expr is None else expr.when(segment == label, i)
    return expr


def grade_rank(grade: Column) -> Column:
    """1 for A down to 4 for D; NULL for anything else."""
    expr = None
    for i, g in enumerate(OLD_GRADES, start=1):
        expr = F.when(grade == g, i) if expr is None else expr.when(grade == g, i)
    return expr


def correlation_strength(r: Column) -> Column:
    a = F.abs(r)
    expr = None
    for label, bound in STRENGTH_BANDS:
        expr = F.when(a > bound, label) if expr is None else expr.when(a > bound, label)
    return F.when(r.isNotNull(), expr.otherwise(WEAK))


def correlation_direction(r: Column) -> Column:
    """Positive only when r > 0; r = 0 reads as negative."""
    return F.when(r.isNotNull(), F.when(r > 0, POSITIVE).otherwise(NEGATIVE))


def is_significant(p: Column, alpha: float = SIGNIFICANCE_LEVEL) -> Column:
    return p < F.lit(alpha)
