"""Identity resolution: find the customer ids that refer to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.text import is_blank
from starmill.operators.components import connected_components, link_by_shared_token
from starmill.operators.joins import Lookup, enrich
from starmill.plans.inputs import open_raw, open_silver
from starmill.schemas import CUSTOMERS, DEMOGRAPHICS
from starmill.sources.scratch import materialize


def identity_evidence(
    versions: DataFrame, customers: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Return pairs of ``cst_id`` and match key (``evidence``). Ids that share a match key are the same person.

    A match key is a customer number from any raw version, or a case-insensitive cleansed name plus a birthdate.
    """
    keyed_versions = versions.filter(
        F.col("cst_id").isNotNull() & ~is_blank(F.col("cst_key"))
    )
    number_evidence = keyed_versions.select(
        "cst_id", F.to_json(F.array("cst_key")).alias("evidence")
    )

    named_customers = customers.filter(
        (F.col("cst_firstname") != "") & (F.col("cst_lastname") != "")
    )
    birthdates = (
        demographics.select(F.col("cid").alias("cst_key"), "bdate").dropna().distinct()
    )
    match_key = F.array(
        F.lower("cst_firstname"), F.lower("cst_lastname"), F.col("bdate").cast("string")
    )
    with_birthdates = enrich(
        named_customers, Lookup(birthdates, "cst_key", fans_out=True), how="inner"
    )
    return number_evidence.unionByName(
        with_birthdates.select("cst_id", F.to_json(match_key).alias("evidence"))
    )


def cluster_identities(
    versions: DataFrame, customers: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Each id with the smallest id and the size of its cluster, following chains of any length."""
    evidence = materialize(identity_evidence(versions, customers, demographics))
    non_root_members = connected_components(
        link_by_shared_token(evidence, "cst_id", "evidence")
    ).toDF("cst_id", "cluster_id")
    sizes = non_root_members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = enrich(non_root_members, Lookup(sizes, "cluster_id")).unionByName(
        sizes.withColumn("cst_id", F.col("cluster_id"))
    )

    ids = versions.select("cst_id").filter(F.col("cst_id").isNotNull()).distinct()
    return ids.join(members, "cst_id", "left").select(
        "cst_id",
        F.coalesce("cluster_id", "cst_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Group the customer ids that share a customer number, or a name and a birthdate."""
    silver = open_silver(spark, source)
    return cluster_identities(
        open_raw(spark, source)[CUSTOMERS], silver[CUSTOMERS], silver[DEMOGRAPHICS]
    )
