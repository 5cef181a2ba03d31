from pyspark.sql import functions as F

from hosplink.operators.components import connected_components, member_components


def test_a_chain_of_thousands_ends_in_one_component(spark):
    links = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(links)
    assert got.agg(F.count("*"), F.min("component"), F.max("component")).first()[:] == (3000, 0, 0)


def test_odd_links_and_separate_groups(spark):
    rows = [(5, 4), (4, 5), (5, 5), (None, 4), (9, 8), (7, 9), (5, 4)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(5, 4), (9, 7), (8, 7)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_members_meet_through_hubs(spark):
    rows = [("a", "h1"), ("b", "h1"), ("b", "h2"), ("c", "h2"), ("d", "h3")]
    got = member_components(spark.createDataFrame(rows, "member string, hub string")).collect()
    assert {tuple(r) for r in got} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")}
