"""Groups of accounts and merchants that collect cashback among themselves.

Accounts that a merchant runs, or that share one purse, pay again and again at the
same few merchants.  In the graph that links an account to each merchant where it
got cashback repeatedly, they stand out as a part with many links for its size.

The densest part is found by peeling: in each round all members with little weight
for the density at hand go at once, so the rounds grow with the logarithm of the
graph only.  The part found has at least 1 / (2 + 2 * ``SLACK``) of the greatest density.
It is then trimmed: without a member that has less weight than the density, it is denser.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.operators.skew import hashed_slice, spread_lookup
from carteira.sources.tables import ensure_checkpoint_dir

SLACK = 0.1
TRIMS = 3
GROUPS = "group_id int, density double, member_type string, member string, links bigint, payments bigint, cashback decimal(28,2), inside_share double"


def cashback_links(transactions: DataFrame) -> DataFrame:
    """(account, merchant, payments, cashback): payments with cashback; a payment delivered again counts once."""
    paid = transactions.where("cashback > 0 and user_id is not null and merchant_name is not null")
    payments = paid.groupBy(F.col("user_id").alias("account"), F.col("merchant_name").alias("merchant"), "transaction_id").agg(F.max("cashback").alias("cashback"))
    return payments.groupBy("account", "merchant").agg(F.count(F.lit(1)).alias("payments"), F.sum("cashback").cast("decimal(28,2)").alias("cashback"))


def weighted(links: DataFrame) -> DataFrame:
    """Links with a ``weight`` that falls with the number of links at either end.

    Sharing a popular merchant says little, and so does a place among the many merchants of a heavy payer.
    """
    known = links
    for end, other in (("account", "merchant"), ("merchant", "account")):
        discount = links.groupBy(end).agg((1 / F.log(F.count(F.lit(1)) + 5)).alias(f"_{end}"))
        known = spread_lookup(known, discount, [end], hashed_slice(links, other), "inner", narrow=links)
    return known.withColumn("weight", F.col("_account") * F.col("_merchant")).drop("_account", "_merchant")


def by_member(links: DataFrame, *sums: str) -> DataFrame:
    """One row for each account and merchant with its number of links and the sums of the named columns."""
    ends = F.array(*[F.struct(F.lit(end).alias("member_type"), F.col(end).alias("member")) for end in ("account", "merchant")])
    members = links.select(F.explode(ends).alias("end"), *sums).select("end.*", *sums)
    return members.groupBy("member_type", "member").agg(F.count(F.lit(1)).alias("links"), *[F.sum(name).alias(name) for name in sums])


def among(links: DataFrame, members: DataFrame) -> DataFrame:
    """The links with both ends among ``members``."""
    for end, other in (("account", "merchant"), ("merchant", "account")):
        kept = members.where(F.col("member_type") == end).select(F.col("member").alias(end))
        links = spread_lookup(links, kept, [end], hashed_slice(links, other), "inner")
    return links.checkpoint()


def densest(links: DataFrame) -> tuple[float, DataFrame]:
    """The density (weight of links per member) and the links of a part nearly as dense as any."""
    best, part, trims = 0.0, links, 0
    heaviest = [F.max(F.when(F.col("member_type") == end, F.col("weight"))) for end in ("account", "merchant")]
    while True:
        members = by_member(links, "weight").checkpoint()
        size, weight, *most = members.agg(F.count(F.lit(1)), F.sum("weight") / 2, *heaviest).first()
        density = weight / size if size else 0.0
        if density > best:
            best, part, best_members = density, links, members
        elif trims:
            return best, part
        # No part of what is left is denser than its heaviest members allow.
        if trims or not size or 1 / sum(1 / each for each in most) <= best:
            if trims == TRIMS:
                return best, part
            trims += 1
            links = among(part, best_members.where(F.col("weight") >= best))
        else:
            links = among(links, members.where(F.col("weight") > 2 * (1 + SLACK) * density))


def collusion_groups(transactions: DataFrame, least_payments: int = 2, groups: int = 2) -> DataFrame:
    """Members of the ``groups`` densest parts of the graph of repeated cashback, the densest first.

    A link is an account with cashback on at least ``least_payments`` payments at a
    merchant.  After each part its links are taken out and the search goes on, so
    a member can be in several groups.  ``inside_share`` is the share of all cashback of the
    member that was collected inside the group: near 1 for accounts that do
    little else.  Rows without account, merchant or cashback don't count.
    Without links there are no groups.
    """
    spark = transactions.sparkSession
    ensure_checkpoint_dir(spark)
    everything = cashback_links(transactions).checkpoint()
    links = weighted(everything.where(F.col("payments") >= least_payments).checkpoint()).checkpoint()
    found = []
    while len(found) < groups and not links.isEmpty():
        density, part = densest(links)
        found.append(by_member(part, "payments", "cashback").select(F.lit(len(found) + 1).alias("group_id"), F.lit(density).alias("density"), "*"))
        links = links.join(part, ["account", "merchant"], "left_anti").checkpoint()
    if not found:
        return spark.createDataFrame([], GROUPS)
    totals = by_member(everything, "cashback").select("member_type", "member", F.col("cashback").alias("_all"))
    members = reduce(DataFrame.unionByName, found).join(totals, ["member_type", "member"])
    share = (F.col("cashback") / F.col("_all")).cast("double")
    return members.select(
        "group_id", "density", "member_type", "member", "links", "payments", F.col("cashback").cast("decimal(28,2)").alias("cashback"), share.alias("inside_share")
    )
