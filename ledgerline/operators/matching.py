"""Matching customer records across CRM and ERP, and the golden customer per party.

Records link when they share a valid normalized email or a ten-digit phone.
Parties are the connected components of those links. Each record is linked to
the least record of each of its keys, so a key shared by very many records
gives one link per record and never a pair of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.operators.components import connected_components
from ledgerline.sources.extracts import current_rows


def customer_records(crm: DataFrame, erp: DataFrame) -> DataFrame:
    """Current CRM and ERP records in one shape: record_id, source_id, name, email, phone, system."""
    c = current_rows(crm, ["account_id"]).select(
        F.concat(F.lit("CRM:"), F.col("account_id")).alias("record_id"), F.col("account_id").alias("source_id"),
        "name", "email", "phone", F.lit("CRM").alias("system"))
    e = current_rows(erp, ["kunnr"]).select(
        F.concat(F.lit("ERP:"), F.col("kunnr")).alias("record_id"), F.col("kunnr").alias("source_id"),
        F.col("kunnm").alias("name"), F.col("smtp_addr").alias("email"), F.col("telf1").alias("phone"), F.lit("ERP").alias("system"))
    return c.unionByName(e)


def link_keys(records: DataFrame) -> DataFrame:
    """(record_id, key) edges: a valid normalized email or a ten-digit phone."""
    email = F.lower(F.trim(F.col("email")))
    digits = R.phone_digits(F.col("phone"))
    by_email = records.where(R.email_valid(email) == "Y").select("record_id", F.concat(F.lit("E:"), email).alias("key"))
    by_phone = records.where(R.phone_valid(F.col("phone")) == "Y").select("record_id", F.concat(F.lit("P:"), digits).alias("key"))
    return by_email.unionByName(by_phone).distinct()


def parties(edges: DataFrame) -> DataFrame:
    """``record_id``, ``component`` = the least record id reachable through shared keys (records with keys only)."""
    first = edges.groupBy("key").agg(F.min("record_id").alias("_first"))
    return connected_components(edges.join(first, "key"), "record_id", "_first").withColumnRenamed("node", "record_id")


def customer_match_crm_erp(crm: DataFrame, erp: DataFrame) -> DataFrame:
    """Records in groups of two or more, with the group's least record id, size and whether both systems appear."""
    records = customer_records(crm, erp)
    comp = parties(link_keys(records))
    sized = comp.join(records.select("record_id", "system"), "record_id").groupBy("component").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.count_distinct("system").alias("_systems"),
    ).where(F.col("group_size") >= 2)
    return comp.join(sized, "component").select(
        "record_id", F.col("component").alias("group_id"), F.col("group_size").cast("long").alias("group_size"),
        F.when(F.col("_systems") > 1, "Y").otherwise("N").alias("has_both"))


def unified_customer_master(crm: DataFrame, erp: DataFrame, headers: DataFrame) -> DataFrame:
    """One golden row per party: matched group or lone record, with surviving name and email and its orders."""
    records = customer_records(crm, erp)
    comp = parties(link_keys(records))
    members = records.join(comp, "record_id", "left").withColumn("party_id", F.coalesce("component", "record_id"))
    name = F.trim(F.col("name"))
    email = F.lower(F.trim(F.col("email")))
    golden = members.groupBy("party_id").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.min_by(F.when(name != "", name), F.when(name.isNotNull() & (name != ""), F.col("record_id"))).alias("customer_name"),
        F.min_by(F.when(R.email_valid(email) == "Y", email), F.when(R.email_valid(email) == "Y", F.col("record_id"))).alias("email"),
    )
    ids = members.select("party_id", F.col("source_id").alias("cid")).distinct()
    orders = headers.select(F.trim("cust_id").alias("cid"), "order_id").where(F.col("cid").isNotNull()).distinct()
    counts = orders.join(ids, "cid").select("party_id", "order_id").distinct().groupBy("party_id").agg(
        F.count(F.lit(1)).alias("order_count"))
    out = golden.join(counts, "party_id", "left")
    return out.select("party_id", F.col("member_count").cast("long").alias("member_count"), "customer_name", "email",
                      F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"))
