"""Where identities are probably wrong: people split over several payee ids, and
payee ids that cover several people.

Both are told by masked tax numbers. A mask shows some digits of the number, and how
many differs from file to file. So two masks can belong to one person when the digits
of one begin with those of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import pseudonym
from ..session import materialize
from ..tables import total_of
from .components import connected_components
from .identity import MATCH_CUTOFF, character_counts, may_reach, name_similarity


def mask_digits(masks: Column) -> Column:
    """The distinct digit strings of a list of masks; masks without digits are ignored."""
    digits = F.transform(masks, lambda mask: F.regexp_replace(mask, "[^0-9]", ""))
    return F.array_distinct(F.filter(digits, lambda d: d != ""))


def merged_namesakes(payees: DataFrame, payments: DataFrame) -> DataFrame:
    """Payee ids whose masks take at least two people to explain.

    ``n_people`` counts the digit strings that are not the beginning of a longer
    one. ``n`` and ``total`` are the payments under the id, which may mix those
    people's money.
    """
    digits = F.col("digits")
    explained = lambda d: F.exists(digits, lambda other: (other != d) & F.startswith(other, d))
    people = payees.select("payee_id", mask_digits(F.col("tax_masks")).alias("digits")).select(
        "payee_id", F.size(F.filter(digits, lambda d: ~explained(d))).cast("long").alias("n_people")).where("n_people >= 2")
    paid = payments.groupBy("payee_id").agg(F.count("*").alias("n"), total_of("gross").alias("total"))
    return people.join(paid, "payee_id", "left").select(
        "payee_id", "n_people", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("total", F.lit(0).cast("decimal(38,2)")).alias("total"))


def identities(accepted: DataFrame, salt: str) -> DataFrame:
    """One row per normalized name among payment rows, with the digits of all its masks."""
    masks = F.array_sort(F.collect_set("tax_mask"))
    return accepted.groupBy("name_norm").agg(masks.alias("masks")).select(
        pseudonym(F.col("name_norm"), salt).alias("payee_id"), "name_norm", mask_digits(F.col("masks")).alias("digits"))


def split_payees(people: DataFrame, cutoff: float = MATCH_CUTOFF) -> DataFrame:
    """Identities that are probably one person under several spellings.

    ``people`` has one row per identity, as ``identities`` gives them. Two are
    linked when a mask of each can belong to one person and their names are
    similar: a Ratcliff/Obershelp ratio of at least ``cutoff`` in either order.
    Links chain. Returns ``payee_id``, ``name_norm`` and ``group_id``, the
    group's smallest payee id, for groups of at least two.

    Only identities with agreeing masks meet, by a join of each mask with the
    beginnings of the others. Character counts then rule out nearly all of them
    before any ratio is computed.
    """
    people = materialize(people)
    counted = people.select("payee_id", "name_norm", character_counts(F.col("name_norm")).alias("counts"), "digits")
    whole = counted.select(F.explode("digits").alias("mask"), F.struct("payee_id", "name_norm", "counts").alias("a"))
    beginnings = F.flatten(F.transform("digits", lambda d: F.transform(
        F.sequence(F.lit(1), F.length(d)), lambda n: F.substring(d, F.lit(1), n))))
    begun = counted.select(F.explode(F.array_distinct(beginnings)).alias("mask"), F.struct("payee_id", "name_norm", "counts").alias("b"))
    pairs = (whole.join(begun, "mask").where("a.payee_id <> b.payee_id")
             .where(may_reach(cutoff, F.col("a.name_norm"), F.col("b.name_norm"), F.col("a.counts"), F.col("b.counts")))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .select("a.payee_id", "a.name_norm", F.col("b.payee_id").alias("other_id"), F.col("b.name_norm").alias("other_name")).distinct())
    ratio = F.greatest(name_similarity("name_norm", "other_name"), name_similarity("other_name", "name_norm"))
    links = (pairs.withColumn("ratio", ratio)
             .where(F.col("ratio") >= cutoff).select(F.col("payee_id").alias("a"), F.col("other_id").alias("b")))
    groups = connected_components(links).select(F.col("node").alias("payee_id"), F.col("component").alias("group_id"))
    return people.select("payee_id", "name_norm").join(groups, "payee_id")


# Reference SQL of the payee ids that cover several people.
MERGED_NAMESAKES_SQL = """
WITH digits AS (
  SELECT DISTINCT payee_id, d FROM (
    SELECT payee_id, regexp_replace(unnest(tax_masks), '[^0-9]', '', 'g') AS d FROM payees) WHERE d <> ''),
people AS (
  SELECT payee_id, count(*) AS n_people FROM digits x
  WHERE NOT EXISTS (SELECT 1 FROM digits y WHERE y.payee_id = x.payee_id AND y.d <> x.d AND starts_with(y.d, x.d))
  GROUP BY payee_id HAVING count(*) >= 2)
SELECT payee_id, n_people, count(p.gross) AS n, CAST(coalesce(sum(p.gross), 0) AS DECIMAL(38,2)) AS total
FROM people LEFT JOIN payments p USING (payee_id) GROUP BY payee_id, n_people
"""
