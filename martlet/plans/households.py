"""Households: consumers linked by shared loyalty cards, phones or devices.

Links are built as stars (every member of a shared group points to the
group's smallest consumer) instead of all pairs, so a card or device shared
by thousands of consumers adds as many edges as it has consumers. Group totals
are checkpointed before they are joined to their members: Spark splits a very
large group over several tasks only if both sides are read from tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import phone_key
from martlet.operators.components import connected_components
from martlet.plans.profiles import flat_addresses
from martlet.plans.tables import ADDRESS_DOCS, PROFILES, RECEIPTS, read_table
from martlet.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges from every node of a group to the group's smallest node."""
    pairs = members.select(F.col(group).alias("_g"), F.col(node).alias("u")).where(
        F.col("_g").isNotNull() & F.col("u").isNotNull()
    ).distinct().checkpoint()
    hub = pairs.groupBy("_g").agg(F.min("u").alias("v")).checkpoint()
    return pairs.join(hub, "_g").where(F.col("u") != F.col("v")).select("u", "v")


def household_edges(profiles: DataFrame, docs: DataFrame, receipts: DataFrame) -> DataFrame:
    cards = profiles.select("regis_lty_id", "regis_cnsm_id").where(F.col("regis_lty_id").isNotNull()).distinct()
    by_card = star_edges(cards, "regis_lty_id", "regis_cnsm_id")
    phones = flat_addresses(docs).select(phone_key("mobile_no").alias("phone"), "consumer_id").where(F.col("phone") != "")
    by_phone = star_edges(phones, "phone", "consumer_id")
    devices = receipts.select("mobile_uid", "loyalty_id").where(
        F.col("mobile_uid").isNotNull() & F.col("loyalty_id").isNotNull()
    ).distinct()
    device_owners = devices.join(cards, devices.loyalty_id == cards.regis_lty_id).select("mobile_uid", "regis_cnsm_id")
    by_device = star_edges(device_owners, "mobile_uid", "regis_cnsm_id")
    return by_card.unionByName(by_phone).unionByName(by_device)


def household_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers in households of two or more, with the household's smallest consumer id and size."""
    profiles = read_table(spark, data_dir, PROFILES)
    docs = read_table(spark, data_dir, ADDRESS_DOCS)
    receipts = read_table(spark, data_dir, RECEIPTS)
    ensure_checkpoint_dir(spark)
    labels = connected_components(household_edges(profiles, docs, receipts))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return labels.join(sizes, "component").select(
        F.col("node").alias("consumer_id"), F.col("component").alias("component_id"), "size"
    )
