"""People registered under several accounts.

Two accounts may belong to one person if their birth dates agree and their names
differ by one letter at most.  Such pairs share a key: the date and the name
with one letter left out.  How much an agreement says depends on how common the
value is, so it is weighed by the share of accounts that have it; a disagreement
counts against the pair.  A pair is accepted if its evidence outweighs the
number of pairs that could agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators.graph import connected_components

#: Traits besides name and birth date; contacts are left out because people have several.
TRAITS = ("state", "gender", "marital_status", "occupation", "income_range")
#: How often two accounts of one person agree in a trait.
STEADY = 0.9


def plain_name(name: str) -> Column:
    """Upper-case letters and digits of a name without accents, single blanks between words."""
    accents = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ", "AAAAAEEEEIIIIOOOOOUUUUCN"
    return F.trim(F.regexp_replace(F.translate(F.upper(F.col(name)), *accents), r"[^\p{L}\p{N}]+", " "))


def candidate_pairs(accounts: DataFrame) -> DataFrame:
    """(a, b): row numbers of accounts with one birth date whose names are close.

    Within a key each account meets its neighbour in the order of all traits, so
    the pairs grow with the accounts, not with their square.
    """
    size = F.length("_name")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda at: F.concat(F.substring("_name", F.lit(1), at - 1), F.substring("_name", at + 1, size)))
    keys = F.array_distinct(F.transform(F.concat(F.array("_name"), shorter), lambda part: F.xxhash64("birth_date", part)))
    filed = accounts.select("_row", F.xxhash64(*TRAITS).alias("_traits"), F.explode(keys).alias("_key"))
    neighbours = Window.partitionBy("_key").orderBy("_traits", "_row")
    return filed.select(F.col("_row").alias("b"), F.lag("_row").over(neighbours).alias("a")).where("a is not null").distinct()


def same_person_accounts(users: DataFrame, odds: float = 10.0) -> DataFrame:
    """(user_id, person_id, person_accounts) of accounts that share their person with another account.

    ``odds`` is how much likelier than chance a pair has to be.  Accounts without
    name or birth date are never joined.  Repeated rows change nothing; an
    account registered more than once may match by any of its registrations.
    """
    rows = users.select("user_id", "birth_date", plain_name("name").alias("_name"), *TRAITS).where("user_id is not null").distinct()
    named = rows.where("birth_date is not null and _name <> ''").withColumn("_row", F.xxhash64("user_id", "birth_date", "_name", *TRAITS)).checkpoint()
    size = named.count()
    if not size:
        return users.sparkSession.createDataFrame([], "user_id string, person_id string, person_accounts bigint")

    def rarity(column: str) -> DataFrame:
        return named.groupBy(column).agg((-F.log2(F.count(F.lit(1)) / size)).alias(f"_bits_{column}"))

    weighed = named.join(rarity("_name"), "_name").join(rarity("birth_date"), "birth_date")
    for trait in TRAITS:
        weighed = weighed.join(F.broadcast(rarity(trait).orderBy(f"_bits_{trait}").limit(1_000)), trait, "left")
    left, right = (weighed.select([F.col(name).alias(f"{side}{name}") for name in weighed.columns]) for side in "ab")
    pairs = candidate_pairs(named).join(left, F.col("a") == F.col("a_row")).join(right, F.col("b") == F.col("b_row"))
    distance = F.levenshtein("a_name", "b_name")
    evidence = F.least("a_bits__name", "b_bits__name") - F.when(distance > 0, 3.0).otherwise(0.0) + F.col("a_bits_birth_date")
    for trait in TRAITS:
        a, b = F.col(f"a{trait}"), F.col(f"b{trait}")
        agreed = F.coalesce(F.col(f"a_bits_{trait}"), F.lit(10.0)) + F.log2(F.lit(STEADY))
        evidence = evidence + F.when(a.isNull() | b.isNull(), 0.0).when(a == b, agreed).otherwise(F.log2(F.lit(1 - STEADY)))
    chance = F.log2(F.lit(float(size))) + F.log2(F.lit(odds))
    links = pairs.where((distance <= 1) & (evidence > chance) & (F.col("auser_id") != F.col("buser_id"))).select(F.col("auser_id").alias("a"), F.col("buser_id").alias("b"))
    people = connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_accounts"))
    return people.join(sizes, "person_id").select("user_id", "person_id", "person_accounts")
