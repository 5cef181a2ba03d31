"""Linking internal client records to the public facility registry by name.

The registry order (region, page, position) breaks ties, as the person reviewing the list reads
it. Names are compared in normal form: white-space tokens sorted and joined by one space.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.types import DoubleType
from pyspark.sql import functions as F

from ..functions.text import second_token, token_sort_key
from ..operators.components import member_components
from ..operators.similarity import close_pairs, lcs_length, top_matches
from ..session import written

CANDIDATES = 5
CLOSE = 70.0  # score from which matches are sought by rare characters

# Row-wise scoring ships by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ordered_registry(listings: DataFrame) -> DataFrame:
    """Registry rows with a name, with ``reg_order``: numbers rising by region, page and item.

    The numbers come from a distributed sort and are written with the rows, so they stay fixed.
    """
    rows = listings.where(F.col("yadmNm").isNotNull()).select(
        "region_code", "page_no", "item_no", "ykiho", "yadmNm", "sgguCdNm", token_sort_key("yadmNm").alias("norm")
    )
    ordered = rows.orderBy("region_code", "page_no", "item_no").withColumn("reg_order", F.monotonically_increasing_id())
    return written(ordered, "registry")


def named_clients(clients: DataFrame) -> DataFrame:
    return clients.where(F.col("client_name").isNotNull()).withColumn("norm", token_sort_key("client_name"))


def link_clients(clients: DataFrame, registry: DataFrame) -> DataFrame:
    """Best registry facility for every named client, at any score, ties to the earliest row.

    Distinct normal forms are matched once: identical forms (score 100) settle by an equi-join, close
    ones by a join on rare characters, and the few without a close one by the bounded search of the
    whole registry; results fan back out to client rows by form.
    """
    reg = ordered_registry(registry)
    first_by_norm = (
        reg.groupBy("norm")
        .agg(F.min_by(F.struct("ykiho", "yadmNm", "reg_order"), F.col("reg_order")).alias("_r"))
        .select("norm", "_r.ykiho", F.col("_r.yadmNm").alias("public_name"), "_r.reg_order")
    )
    c = named_clients(clients)
    left = c.select(F.col("norm").alias("left_id"), F.col("norm").alias("left_norm")).distinct()
    right = first_by_norm.select(
        F.col("norm").alias("right_id"), F.col("norm").alias("right_norm"), F.col("reg_order").alias("right_order")
    )
    exact = left.join(right, left["left_id"] == right["right_id"], "left_semi").select(
        "left_id", F.col("left_id").alias("right_id"), F.lit(100.0).alias("score")
    )
    rest = left.join(right, left["left_id"] == right["right_id"], "left_anti")
    near = close_pairs(rest, right, CLOSE).join(right, "right_norm")
    near = near.groupBy(F.col("left_norm").alias("left_id")).agg(F.max(F.struct("score", -F.col("right_order"), "right_id")).alias("_best"))
    near = written(near.select("left_id", "_best.right_id", "_best.score"), "close")
    far = top_matches(rest.join(near, "left_id", "left_anti"), right, k=1).select("left_id", "right_id", "score")
    best = exact.unionByName(near).unionByName(far)
    matched = best.join(first_by_norm, best["right_id"] == first_by_norm["norm"]).select(
        F.col("left_id").alias("norm"), F.col("ykiho").alias("_matched_id"), "public_name", "score"
    )
    return c.join(matched, on="norm").select(
        "client_code",
        F.col("client_name").alias("internal_name"),
        "public_name",
        F.col("score").cast("double").alias("score"),
        F.col("_matched_id").alias("ykiho"),
    )


def fuzzy_candidates(clients: DataFrame, registry: DataFrame, k: int = CANDIDATES) -> DataFrame:
    """For each client, the top ``k`` registry rows of the same district by score.

    A client's district is the second token of its address; a registry row's is ``sgguCdNm``.
    The district blocks the search, and a crowded district is split over several tasks.
    """
    reg = ordered_registry(registry).where(F.col("sgguCdNm").isNotNull())
    c = named_clients(clients).where(F.col("address").isNotNull()).withColumn("block", second_token("address"))
    c = c.select("client_code", "norm", "block")
    c = c.where(F.col("block").isNotNull())
    left = c.select("block", F.col("client_code").alias("left_id"), F.col("norm").alias("left_norm"))
    right = reg.select(
        F.col("sgguCdNm").alias("block"),
        F.col("reg_order").cast("string").alias("right_id"),
        F.col("norm").alias("right_norm"),
        F.col("reg_order").alias("right_order"),
    )
    top = top_matches(left, right, k=k, block=True)
    return top.join(reg.select("reg_order", "ykiho", "yadmNm"), top["right_order"] == reg["reg_order"]).select(
        F.col("left_id").alias("client_code"),
        "rank",
        "ykiho",
        F.col("yadmNm").alias("public_name"),
        "score",
    )


def exact_token_matches(clients: DataFrame, registry: DataFrame) -> DataFrame:
    """Every (client, registry row) pair whose names have the same normal form."""
    reg = ordered_registry(registry).select("norm", "region_code", "page_no", "item_no", "ykiho", "yadmNm")
    c = named_clients(clients).select("client_code", "norm")
    return c.join(reg, on="norm").select(
        "client_code", "region_code", "page_no", "item_no", "ykiho", F.col("yadmNm").alias("public_name")
    )


def match_accuracy(links: DataFrame, clients: DataFrame, registry: DataFrame) -> DataFrame:
    """Share of staff-confirmed clients whose automatic best match is the confirmed facility."""
    confirmed = clients.where(F.col("ykiho").isNotNull()).select(
        "client_code", F.col("ykiho").alias("confirmed")
    )
    reg_ids = registry.where(F.col("yadmNm").isNotNull()).select(F.col("ykiho").alias("confirmed")).distinct()
    in_reg = reg_ids.withColumn("_in", F.lit(True))
    rows = links.select("client_code", F.col("ykiho").alias("matched")).join(confirmed, on="client_code")
    rows = rows.join(in_reg, on="confirmed", how="left")
    agg = rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.count_if(F.col("matched") == F.col("confirmed")).cast("bigint").alias("agree"),
        F.count_if(F.coalesce(F.col("_in"), F.lit(False))).cast("bigint").alias("confirmed_in_registry"),
    )
    return agg.withColumn(
        "accuracy", F.when(F.col("clients") > 0, F.col("agree").cast("double") / F.col("clients"))
    )


@F.pandas_udf(DoubleType())
def _pair_score(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b):
        if x is None or y is None:
            out.append(None)
        else:
            total = len(x) + len(y)
            out.append(100.0 if total == 0 else 200.0 * lcs_length(x, y) / total)
    return pd.Series(out, dtype="float64")


def pair_score(a, b):
    """Token-sort score of two name columns, row by row (Arrow-batched)."""
    return _pair_score(token_sort_key(a), token_sort_key(b))


def confirmed_link_scores(clients: DataFrame, facilities: DataFrame) -> DataFrame:
    """Name similarity of each staff-confirmed link, for reviewing weak confirmations."""
    c = clients.where(F.col("client_name").isNotNull() & F.col("ykiho").isNotNull())
    f = facilities.select("ykiho", "yadmNm")
    joined = c.join(f, on="ykiho")
    return joined.select(
        "client_code",
        "ykiho",
        "client_name",
        "yadmNm",
        F.when(F.col("yadmNm").isNotNull(), pair_score(F.col("client_name"), F.col("yadmNm"))).alias("score"),
    )


def shared_match_groups(links: DataFrame) -> DataFrame:
    """Registry facilities chosen as best match by two or more clients."""
    g = links.groupBy("ykiho").agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.array_join(F.array_sort(F.collect_list("client_code")), ", ").alias("client_codes"),
        F.max("score").alias("best_score"),
        F.min("score").alias("worst_score"),
    )
    return g.where(F.col("clients") >= 2).select("ykiho", "clients", "client_codes", "best_score", "worst_score")


def client_duplicate_groups(clients: DataFrame, links: DataFrame) -> DataFrame:
    """Client records that refer to one facility, following links transitively.

    Two clients are linked by the same confirmed id, or by both matching one registry id at
    score 100. Each id is a hub of a bipartite graph, so no pairs of clients are formed.
    """
    confirmed = clients.where(F.col("ykiho").isNotNull()).select(
        F.col("client_code").alias("member"), F.concat(F.lit("confirmed:"), F.col("ykiho")).alias("hub")
    )
    exact = links.where(F.col("score") == 100.0).where(F.col("ykiho").isNotNull()).select(
        F.col("client_code").alias("member"), F.concat(F.lit("matched:"), F.col("ykiho")).alias("hub")
    )
    labels = member_components(confirmed.unionByName(exact))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, on="component").where(F.col("group_size") >= 2).select(
        F.col("member").alias("client_code"),
        F.col("component").alias("group_id"),
        F.col("group_size").cast("bigint"),
    )
