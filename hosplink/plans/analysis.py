"""The analysis table of graded facilities and the tests of what goes with a grade.

``facility_profile`` puts one row per graded facility next to its registry class, equipment,
doctors and former subjective grade; the tests read only that table, so each is one small
aggregate over it.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, permutations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType, IntegralType, StringType

from ..functions.labels import OLD_GRADES, grade_rank, segment_rank
from ..functions.text import int_from_text
from ..operators import stats
from ..operators.logistic import logistic_weights
from ..session import written

VIP = "VIP (최우수)"
HIGH_GRADES = (VIP, "Loyal (우수)")
TOP_GRADE = "A"

# Tests over the analysis table: (test, first column, second column).
GRADE_DRIVER_TESTS = (
    ("chi_square", "Segment", "clCdNm"),
    ("chi_square", "Segment", "has_dialysis_machine"),
    ("anova", "total_equip_count", "Segment"),
    ("anova", "doctors", "Segment"),
    ("pearson", "doctors", "Monetary"),
    ("pearson", "Recency", "Monetary"),
)

# Type names as the analysis table declares them.
_TYPE_NAMES = {"StringType": "string", "LongType": "bigint", "IntegerType": "int", "DoubleType": "double"}


def facility_profile(
    segments: DataFrame,
    facilities: DataFrame,
    flags: DataFrame,
    departments: DataFrame,
    clients: DataFrame,
) -> DataFrame:
    """One row per graded facility: RFM result, class, district, equipment, doctors, old grade.

    Every side is aggregated to one row per ykiho before the left joins, so the table keeps
    exactly the facilities of the grading.
    """
    doctors = departments.groupBy("ykiho").agg(F.sum(int_from_text("ddt")).cast("bigint").alias("doctors"))
    grades = clients.where(F.col("ykiho").isNotNull()).groupBy("ykiho").agg(F.min("old_grade").alias("old_grade"))
    out = (
        segments.select("ykiho", "Recency", "Frequency", F.col("Monetary").cast("double").alias("Monetary"), "RFM_Score", "Segment")
        .join(facilities.select("ykiho", "clCdNm", "sgguCdNm"), on="ykiho", how="left")
        .join(flags.select("ykiho", "total_equip_count", "has_dialysis_machine"), on="ykiho", how="left")
        .join(doctors, on="ykiho", how="left")
        .join(grades, on="ykiho", how="left")
    )
    return out.select(
        "ykiho", "Recency", "Frequency", "Monetary", "RFM_Score", "Segment", "clCdNm", "sgguCdNm",
        "total_equip_count", "has_dialysis_machine", "doctors", "old_grade",
    )


def role_of(data_type) -> str:
    if isinstance(data_type, StringType):
        return "categorical"
    if isinstance(data_type, (IntegralType, FractionalType, DecimalType)):
        return "numeric"
    return "other"


def column_roles(df: DataFrame) -> DataFrame:
    """Each column's declared type and role: categorical (text), numeric, or other."""
    rows = [
        (f.name, _TYPE_NAMES.get(type(f.dataType).__name__, f.dataType.simpleString()), role_of(f.dataType))
        for f in df.schema.fields
    ]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, role string")


def require_role(df: DataFrame, column: str, role: str) -> None:
    """Refuse a test argument whose column does not have the role the test needs."""
    actual = role_of(df.schema[column].dataType)
    if actual != role:
        raise ValueError(f"column {column!r} is {actual}, the test needs {role}")


def graded_pairs(profile: DataFrame) -> DataFrame:
    return profile.where(F.col("old_grade").isNotNull() & F.col("Segment").isNotNull())


def grade_contingency(profile: DataFrame) -> DataFrame:
    """Former grade by segment, every cell of the present values, empty cells 0."""
    return stats.contingency_table(graded_pairs(profile), "old_grade", "Segment")


def grade_chi_square_cells(profile: DataFrame) -> DataFrame:
    cells = stats.chi_square_cells(grade_contingency(profile), "old_grade", "Segment")
    return cells.select(
        "old_grade", "Segment", "observed", F.col("expected").cast("double"), F.col("contribution").cast("double")
    )


def grade_chi_square(profile: DataFrame) -> DataFrame:
    return stats.chi_square(graded_pairs(profile), "old_grade", "Segment")


def vip_top_grade_chi_square(profile: DataFrame) -> DataFrame:
    """2 x 2 test: is the facility VIP, against was it a former top-grade client."""
    flags = graded_pairs(profile).select(
        (F.col("Segment") == VIP).alias("is_vip"), (F.col("old_grade") == TOP_GRADE).alias("grade_a")
    )
    return stats.chi_square(flags, "is_vip", "grade_a")


# Each test: how many pairs share a scan, its statistic's column, and the roles of its two columns.
TESTS = {
    "chi_square": (stats.chi_squares, "statistic", ("categorical", "categorical")),
    "anova": (stats.anovas, "f_stat", ("categorical", "numeric")),
    "pearson": (stats.pearsons, "r", ("numeric", "numeric")),
}


def test_results(profile: DataFrame, test: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """``test`` (the pair's number), ``n, statistic, p_value, significant`` for pairs of columns.

    For ``anova`` a pair is the group and the value. Columns without the role the test needs are refused.
    """
    run, statistic, roles = TESTS[test]
    for pair in pairs:
        for column, role in zip(pair, roles, strict=True):
            require_role(profile, column, role)
    return run(profile, pairs).select("test", "n", F.col(statistic).alias("statistic"), "p_value", "significant")


def grade_drivers(profile: DataFrame, tests=GRADE_DRIVER_TESTS) -> DataFrame:
    """One result row per test over the analysis table, after checking column roles.

    The analysis table (one row per graded facility) is written once for the aggregates that read
    it, so the sources behind it are scanned once; tests of one kind share a scan.
    """
    unknown = {test for test, _, _ in tests} - set(TESTS)
    if unknown:
        raise ValueError(f"unknown tests: {unknown}")
    profile = written(profile, "profile")
    parts = []
    for kind in TESTS:
        chosen = [(i, a, b) for i, (test, a, b) in enumerate(tests, start=1) if test == kind]
        if not chosen:
            continue
        # The list names the tested value first, then the group.
        results = test_results(profile, kind, [(b, a) if kind == "anova" else (a, b) for _, a, b in chosen])
        names = profile.sparkSession.createDataFrame(
            [(n, i, kind, a, b) for n, (i, a, b) in enumerate(chosen)], "_n int, test_id int, _kind string, var_a string, var_b string"
        )
        joined = names.join(results, names["_n"] == results["test"])
        parts.append(joined.select("test_id", F.col("_kind").alias("test"), "var_a", "var_b", "n", "statistic", "p_value", "significant"))
    return reduce(DataFrame.unionByName, parts)


def trait_test_matrix(profile: DataFrame) -> DataFrame:
    """Every test over every pair of traits, the columns of the analysis table but its id.

    ``chi_square`` and ``pearson`` take each two traits once, in their order in the table; ``anova``
    takes them both ways, the group first. Where the columns' roles do not fit the test, ``accepted``
    is false and there are no figures.
    """
    profile = written(profile, "profile")
    traits = profile.columns[1:]
    role = {c: role_of(profile.schema[c].dataType) for c in traits}
    parts = []
    for kind, (_, _, roles) in TESTS.items():
        pairs = [*permutations(traits, 2)] if kind == "anova" else [*combinations(traits, 2)]
        fits = [p for p in pairs if (role[p[0]], role[p[1]]) == roles]
        number = {p: i for i, p in enumerate(fits)}
        names = profile.sparkSession.createDataFrame(
            [(kind, *p, p in number, number.get(p)) for p in pairs], "_kind string, var_a string, var_b string, accepted boolean, _n int"
        )
        results = test_results(profile, kind, fits)
        joined = names.join(results, names["_n"] == results["test"], "left")
        parts.append(joined.select(F.col("_kind").alias("test"), "var_a", "var_b", "accepted", "n", "statistic", "p_value", "significant"))
    return reduce(DataFrame.unionByName, parts)


def top_grade_factors(profile: DataFrame) -> DataFrame:
    """How the odds of a high grade change with each trait when the others are held equal.

    A high grade is VIP or Loyal. Traits are equipment, doctors, a dialysis machine and each facility
    class, all measured in standard deviations; ``odds_ratio`` is the factor of one. Facilities that lack
    a trait are left out.
    """
    known = stats.drop_missing(profile, ["total_equip_count", "doctors", "has_dialysis_machine", "clCdNm"])
    rows = known.select(
        F.coalesce(F.col("Segment").isin(*HIGH_GRADES), F.lit(False)).cast("double").alias("high"),
        F.col("total_equip_count").cast("double").alias("total_equip_count"),
        F.col("doctors").cast("double").alias("doctors"),
        (F.col("has_dialysis_machine") == "Y").cast("double").alias("has_dialysis_machine"),
        "clCdNm",
    )
    weights = logistic_weights(rows, "high", ["total_equip_count", "doctors", "has_dialysis_machine"], "clCdNm", penalty=0.005)
    odds = [(name, math.exp(w)) for name, w in weights.items()]
    return profile.sparkSession.createDataFrame(odds, "feature string, odds_ratio double")


def segment_class_mix(segments: DataFrame, facilities: DataFrame) -> DataFrame:
    """Customers per (facility class, segment) and their share of the class."""
    rows = segments.select("ykiho", "Segment").join(facilities.select("ykiho", "clCdNm"), on="ykiho", how="left")
    pairs = rows.groupBy("clCdNm", "Segment").agg(F.count(F.lit(1)).alias("customers"))
    per_class = rows.groupBy("clCdNm").agg(F.count(F.lit(1)).alias("_class_total"))
    return pairs.join(per_class, on=pairs["clCdNm"].eqNullSafe(per_class["clCdNm"])).select(
        pairs["clCdNm"],
        "Segment",
        F.col("customers").cast("bigint"),
        (F.col("customers") / F.col("_class_total")).cast("double").alias("share"),
    )


def dialysis_targets(segments: DataFrame, flags: DataFrame) -> DataFrame:
    """Facilities owning a dialysis machine whose segment is Potential or Risk."""
    weak = segments.where(F.col("Segment").isin("Potential (잠재)", "Risk (이탈위험)"))
    owners = flags.where(F.col("has_dialysis_machine") == "Y").select("ykiho", "total_equip_count")
    return weak.join(owners, on="ykiho").select("ykiho", "Segment", "RFM_Score", "Monetary", "total_equip_count")


def client_regrade(clients: DataFrame, segments: DataFrame) -> DataFrame:
    """Every client with its new segment next to its former grade, and whether it moved."""
    seg = segments.select(F.col("ykiho").alias("_sid"), "Segment", "RFM_Score")
    out = clients.join(seg, clients["ykiho"] == seg["_sid"], "left")
    changed = F.when(
        F.col("old_grade").isNotNull() & F.col("Segment").isNotNull(),
        F.coalesce(grade_rank(F.col("old_grade")) != segment_rank(F.col("Segment")), F.lit(True)),
    )
    return out.select("client_code", "client_name", "ykiho", "old_grade", "Segment", "RFM_Score", changed.alias("changed"))


def blended_grade(regrade: DataFrame, weight_new: float = 0.5) -> DataFrame:
    """One final grade A to D from the former grade and the RFM segment.

    Both are ranked 1 (best) to 4; the blend is the weighted mean of the two ranks, rounded
    half toward the better grade. With only one of them known, that one decides; with neither,
    the final grade is NULL.
    """
    old = grade_rank(F.col("old_grade")).cast("double")
    new = segment_rank(F.col("Segment")).cast("double")
    mix = F.when(old.isNotNull() & new.isNotNull(), F.lit(weight_new) * new + F.lit(1.0 - weight_new) * old).otherwise(
        F.coalesce(new, old)
    )
    rank = F.ceil(mix - F.lit(0.5)).cast("int")
    final = F.try_element_at(F.array(*[F.lit(g) for g in OLD_GRADES]), rank)
    return regrade.select(
        "client_code", "client_name", "ykiho", "old_grade", "Segment", "RFM_Score",
        F.when(rank.isNotNull(), final).alias("final_grade"),
        mix.alias("blend_rank"),
    )


def client_registry_enrichment(clients: DataFrame, facilities: DataFrame) -> DataFrame:
    f = facilities.select(F.col("ykiho").alias("_fid"), "yadmNm", "clCdNm", "sgguCdNm", "addr")
    out = clients.join(f, clients["ykiho"] == f["_fid"], "left")
    return out.select(
        "client_code", "client_name", "ykiho", "yadmNm", "clCdNm", "sgguCdNm", "addr",
        F.col("_fid").isNotNull().alias("in_registry"),
    )


def prospect_facilities(facilities: DataFrame, clients: DataFrame, sales: DataFrame) -> DataFrame:
    """Registry facilities no client row or sales line refers to."""
    known = (
        clients.select("ykiho").where(F.col("ykiho").isNotNull())
        .unionByName(sales.select("ykiho").where(F.col("ykiho").isNotNull()))
        .distinct()
    )
    return facilities.join(known, on="ykiho", how="left_anti").select("ykiho", "yadmNm", "clCdNm", "sgguCdNm", "addr")


def size_band(col):
    """Coarse size band of a count: none, 1-2, 3-9, 10-49, 50 or more (NULL stays NULL)."""
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(col <= 0, "0")
        .when(col <= 2, "1-2")
        .when(col <= 9, "3-9")
        .when(col <= 49, "10-49")
        .otherwise("50+")
    )


def facility_traits(facilities: DataFrame, flags: DataFrame, departments: DataFrame) -> DataFrame:
    """Registry and detail traits of every registry facility, for comparing facilities."""
    doctors = departments.groupBy("ykiho").agg(F.sum(int_from_text("ddt")).cast("bigint").alias("doctors"))
    t = (
        facilities.select("ykiho", "yadmNm", "clCdNm", "sgguCdNm")
        .join(flags.select("ykiho", "total_equip_count", "has_dialysis_machine"), on="ykiho", how="left")
        .join(doctors, on="ykiho", how="left")
    )
    return t.withColumn("doctor_band", size_band(F.col("doctors"))).withColumn(
        "equipment_band", size_band(F.col("total_equip_count"))
    )


# Peer groups from the most to the least specific; a facility takes the first with peers.
PEER_LEVELS = (
    ("class_doctors_equipment", ("clCdNm", "doctor_band", "equipment_band")),
    ("class_doctors", ("clCdNm", "doctor_band")),
    ("class", ("clCdNm",)),
    ("all", ("_all",)),
)


def new_client_sales_forecast(traits: DataFrame, profile: DataFrame, min_peers: int = 3) -> DataFrame:
    """Likely spending of registry facilities that are not graded clients yet.

    Each prospect is compared with graded facilities sharing its class, doctor band and
    equipment band; when fewer than ``min_peers`` share all three, the comparison widens to
    class and doctor band, then class, then every graded facility. The forecast is the peers'
    median ``Monetary`` (spending is heavily skewed, so a mean follows the largest buyers), from
    a mergeable quantile sketch, with the peer count and the peers' most common segment. Peer
    statistics are grouped aggregates joined back on the group keys (NULL keys match NULL keys).
    """
    # Four peer levels read the graded facilities: write them rather than rebuild them.
    graded = written(
        profile.select("ykiho", "Monetary", "Segment")
        .join(traits.drop("yadmNm", "sgguCdNm"), on="ykiho", how="left")
        .withColumn("_all", F.lit("")),
        "graded",
    )
    prospects = traits.join(profile.select("ykiho"), on="ykiho", how="left_anti").withColumn("_all", F.lit(""))
    result = prospects.select("ykiho", "yadmNm", "clCdNm", "doctor_band", "equipment_band", "_all")
    for name, keys in PEER_LEVELS:
        keys = list(keys)
        seg_counts = graded.groupBy(*keys, "Segment").agg(F.count(F.lit(1)).alias("_sc"))
        top_seg = seg_counts.groupBy(*[F.col(k).alias(f"_top_{k}") for k in keys]).agg(
            F.max_by("Segment", F.struct(F.col("_sc"), F.col("Segment"))).alias(f"_seg_{name}")
        )
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_top_{k}")) for k in keys])
        peer = graded.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"_n_{name}"),
            F.percentile_approx("Monetary", 0.5, 10_000).alias(f"_m_{name}"),
        ).join(top_seg, same)
        if keys == ["_all"]:
            # The widest level is one group: its figures are three scalars, added as literals.
            overall = peer.first()
            values = (overall[f"_n_{name}"], overall[f"_m_{name}"], overall[f"_seg_{name}"]) if overall else (None, None, None)
            result = result.select(
                "*",
                F.lit(values[0]).cast("bigint").alias(f"_n_{name}"),
                F.lit(values[1]).cast("double").alias(f"_m_{name}"),
                F.lit(values[2]).cast("string").alias(f"_seg_{name}"),
            )
            continue
        peer = peer.select(*[F.col(k).alias(f"_{name}_{k}") for k in keys], f"_n_{name}", f"_m_{name}", f"_seg_{name}")
        cond = [result[k].eqNullSafe(peer[f"_{name}_{k}"]) for k in keys]
        result = result.join(peer, on=cond, how="left").drop(*[f"_{name}_{k}" for k in keys])
    level = monetary = peers = segment = None
    for name, _ in PEER_LEVELS:
        ok = F.col(f"_n_{name}") >= (min_peers if name != "all" else 1)
        level = F.when(ok, name) if level is None else level.when(ok, name)
        monetary = F.when(ok, F.col(f"_m_{name}")) if monetary is None else monetary.when(ok, F.col(f"_m_{name}"))
        peers = F.when(ok, F.col(f"_n_{name}")) if peers is None else peers.when(ok, F.col(f"_n_{name}"))
        segment = F.when(ok, F.col(f"_seg_{name}")) if segment is None else segment.when(ok, F.col(f"_seg_{name}"))
    return result.select(
        "ykiho", "yadmNm", "clCdNm", "doctor_band", "equipment_band",
        level.alias("peer_level"), peers.cast("bigint").alias("peers"),
        monetary.alias("forecast_monetary"), segment.alias("likely_segment"),
    )


# The regrade stated as SQL (DuckDB dialect): client rows next to their RFM segment.
def client_regrade_sql(segments_sql: str) -> str:
    return (
        "WITH seg AS (" + segments_sql + """)
SELECT c.client_code, c.client_name, c.ykiho, c.old_grade, s.Segment, s.RFM_Score,
       CASE WHEN c.old_grade IS NULL OR s.Segment IS NULL THEN NULL
            ELSE coalesce(
              (CASE c.old_grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 END) <>
              (CASE s.Segment WHEN 'VIP (최우수)' THEN 1 WHEN 'Loyal (우수)' THEN 2
                              WHEN 'Potential (잠재)' THEN 3 WHEN 'Risk (이탈위험)' THEN 4 END), TRUE) END AS changed
FROM client_list c LEFT JOIN seg s ON c.ykiho = s.ykiho
"""
    )
