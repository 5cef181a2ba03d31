"""Turn a raw document collection into packed training sequences.

Four stages, each written as Parquet and read again before the next:

1. ``toxicity`` drops documents that the toxicity model rejects.
2. ``near_copies`` keeps one document of each group of near-copies, the one with the smallest id.
3. ``secrets`` replaces credentials in the texts by ``[secret]``; every document stays.
4. ``packing`` cuts the texts into tokens and places them, with their ids, in sequences of at most 4096.

All but the last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosplink.llm import near_copies, packing, secrets, toxicity
from hosplink.llm.tables import read
from hosplink.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read(spark, sf_dir, "labels")
    model = toxicity.fit(toxicity.labelled(docs, labels))
    # The other columns wait in a struct, whatever their names.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("_others")
    kept = toxicity.with_toxicity(docs.select("text", others), model).where(F.col("toxicity") < toxicity.REJECT_FROM)
    return kept.select(*["text" if c == "text" else F.col("_others")[c].alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    groups = near_copies.near_copy_groups(docs)
    copies = groups.where("doc_id != group_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.redact(docs, secrets.fit(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_each),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``sf_dir`` and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
