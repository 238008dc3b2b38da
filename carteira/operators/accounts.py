"""Accounts that belong together because they share contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.money import money_sum
from carteira.operators.graph import connected_components
from carteira.operators.layers import LAYER_VIEWS_SQL
from carteira.operators.skew import hashed_slice, spread_lookup


def contacts(users: DataFrame) -> DataFrame:
    """Distinct (user_id, contact) of usable phones and e-mails of silver users.

    A usable phone has country code 55 and 12 or 13 digits; a usable e-mail has an @.
    """
    phone = F.when(F.col("phone").rlike(r"^55[0-9]{10,11}\z"), F.concat(F.lit("phone "), "phone"))
    email = F.when(F.col("email").contains("@"), F.concat(F.lit("email "), F.trim("email")))
    return users.where("user_id is not null").select("user_id", F.explode(F.array(phone, email)).alias("contact")).where("contact is not null").distinct()


def linked_accounts(users: DataFrame, fact: DataFrame) -> DataFrame:
    """Groups of accounts connected through shared phones or e-mails, and their cashback.

    Every account is linked to the first account of each of its contacts, which
    connects the same accounts as linking all pairs.  One row per account in a
    group of two or more; ``group_id`` is the group's smallest user_id.
    """
    known = contacts(users)
    firsts = known.groupBy("contact").agg(F.min("user_id").alias("b"))
    links = spread_lookup(known, firsts, ["contact"], hashed_slice(known, "user_id"), "inner").select(F.col("user_id").alias("a"), "b")
    groups = connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    paid = fact.groupBy("user_id").agg(money_sum("cashback").alias("cashback"))
    none = F.lit(0).cast("decimal(28,2)")
    members = groups.join(paid, "user_id", "left").select("user_id", "group_id", F.coalesce("cashback", none).alias("cashback")).checkpoint()
    totals = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_accounts"), F.sum("cashback").cast("decimal(38,2)").alias("group_cashback"))
    return spread_lookup(members, totals, ["group_id"], hashed_slice(members, "user_id"), "inner").select(
        "user_id", "group_id", "group_accounts", "cashback", "group_cashback"
    )


LINKED_ACCOUNTS_SQL = (
    LAYER_VIEWS_SQL.replace("WITH ", "WITH RECURSIVE ", 1)
    + """, contact AS (
  SELECT user_id, 'p' || phone AS c FROM silver_users WHERE regexp_full_match(phone, '55[0-9]{10,11}')
  UNION SELECT user_id, 'e' || trim(email) FROM silver_users WHERE email LIKE '%@%'),
link AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM contact x JOIN contact y ON x.c = y.c),
reach AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a),
grouped AS (SELECT a AS user_id, min(b) AS group_id, count(*) AS group_accounts FROM reach GROUP BY a HAVING count(*) > 1),
own AS (SELECT g.*, coalesce((SELECT sum(cashback) FROM fact f WHERE f.user_id = g.user_id), 0) AS cashback FROM grouped g)
SELECT user_id, group_id, group_accounts, cashback, sum(cashback) OVER (PARTITION BY group_id) AS group_cashback FROM own"""
)
