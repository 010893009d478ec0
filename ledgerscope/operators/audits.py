"""Audits of the whole ledger: what gives payees away, yearly income statements
and a register of all anomaly findings."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import MONEY, total_of
from . import detectors

# What the state publishes beside the payees' names.
PUBLIC_FACTS = ("case_id", "district", "court", "period", "gross")
# Those with so many values that few payments share one.
TELLING_FACTS = ("case_id", "gross")
# Payments that one task compares, so that its memory doesn't grow with the ledger.
ROWS_PER_TASK = 100_000

DETECTORS = ("geographic_spread", "monthly_spikes", "yoy_jumps", "court_dominance", "ticket_outliers", "repeated_cases")


def exposed_payees(payments: DataFrame, facts: tuple[str, ...] = PUBLIC_FACTS) -> DataFrame:
    """How many payments and payees each combination of facts singles out.

    A payment is exposed when all rows with its facts belong to one payee; a
    missing fact counts as a value. Returns ``facts`` (joined by commas),
    ``n_payments`` and ``n_payees`` for every non-empty combination, also of an
    empty ledger. There can be up to six facts.

    The ledger is shuffled once for each telling fact, not for each combination:
    rows that share its value then lie in one task, which compares them in all
    combinations with that fact. The other facts have few values together, so
    their combinations are counted from those.
    """
    subsets = [subset for size in range(1, len(facts) + 1) for subset in combinations(facts, size)]
    if len(subsets) > 63:
        raise ValueError("at most six facts can be combined")
    bits = {frozenset(subset): 1 << i for i, subset in enumerate(subsets)}
    n_tasks = max(payments.sparkSession.sparkContext.defaultParallelism, payments.count() // ROWS_PER_TASK + 1)
    rest, parts = list(facts), []
    for fact in TELLING_FACTS:
        if fact in rest:
            rest.remove(fact)
            parts.append(_exposed_with(fact, rest, payments, bits, n_tasks))
    if rest:
        parts.append(_exposed_by_few_values(rest, payments, bits))
    exposed = reduce(DataFrame.unionByName, parts)

    # One pass finds the combinations that expose each payee and the payments that each set of combinations exposes.
    totals = exposed.groupingSets([[F.col("payee_id")], [F.col("sets")]], "payee_id", "sets").agg(
        F.grouping("sets").alias("of_payee"), F.bit_or("sets").alias("found"), F.sum("n").alias("n"))
    each = F.explode(F.array(*(F.struct(F.lit(",".join(s)).alias("facts"), F.lit(bits[frozenset(s)]).cast("long").alias("bit")) for s in subsets)))
    counts = totals.select("of_payee", "found", "n", each.alias("set")).where(F.col("found").bitwiseAND(F.col("set.bit")) != 0).groupBy("set.facts").agg(
        F.sum(F.when(F.col("of_payee") == 0, F.col("n"))).alias("n_payments"), F.count_if(F.col("of_payee") == 1).alias("n_payees"))
    named = payments.sparkSession.createDataFrame([(",".join(s),) for s in subsets], "facts string")
    return named.join(F.broadcast(counts), "facts", "left").select(
        "facts", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_payments", "n_payees")))


def _one_payee(groups: DataFrame) -> DataFrame:
    """The groups of payments that belong to one payee: ``payee_id``, ``sets`` and ``n``."""
    return groups.where("payee_id = other").select("payee_id", "sets", "n")


def _exposed_with(fact: str, others: list[str], payments: DataFrame, bits: dict, n_tasks: int) -> DataFrame:
    """What ``fact`` exposes together with any of ``others``.

    ``sets`` holds the bits of the combinations. A value that only one payee has
    exposes its payments in all of them, so only rows with shared values are
    compared further.
    """
    more = [subset for size in range(1, len(others) + 1) for subset in combinations(others, size)]
    bit = lambda subset: bits[frozenset((fact, *subset))]
    part = lambda sets, subset: F.struct(F.lit(sets).cast("long").alias("sets"), *(
        (F.col(c) if c in subset else F.lit(None).cast(payments.schema[c].dataType)).alias(c) for c in others))
    everywhere = F.array(part(sum(map(bit, [(), *more])), ()))
    alike = Window.partitionBy(fact)
    rows = payments.select("payee_id", fact, *others).repartition(n_tasks, fact).withColumn(
        "alone", F.min("payee_id").over(alike) == F.max("payee_id").over(alike))
    compared = F.when(F.col("alone"), everywhere)
    compared = compared.otherwise(F.array(*(part(bit(subset), subset) for subset in more))) if more else compared
    # Grouping by the fact and more keeps rows in the task that has them.
    return _one_payee(rows.select("payee_id", fact, F.explode(compared).alias("part")).groupBy(fact, "part.sets", *(f"part.{c}" for c in others)).agg(
        F.max("payee_id").alias("other"), F.min("payee_id").alias("payee_id"), F.count("*").alias("n")))


def _exposed_by_few_values(facts: list[str], payments: DataFrame, bits: dict) -> DataFrame:
    """What combinations of ``facts`` alone expose, from one row for each of their values."""
    subsets = [subset for size in range(1, len(facts) + 1) for subset in combinations(facts, size)]
    values = payments.groupBy(*facts).agg(F.min("payee_id").alias("first"), F.max("payee_id").alias("last"), F.count("*").alias("n"))
    # The bit of a fact is set in Spark's grouping id when the combination lacks it.
    lacks = lambda subset: sum(1 << len(facts) - 1 - i for i, fact in enumerate(facts) if fact not in subset)
    sets = F.create_map(*(F.lit(x).cast("long") for subset in subsets for x in (lacks(subset), bits[frozenset(subset)])))
    groups = values.groupingSets([[F.col(c) for c in subset] for subset in subsets], *facts).agg(
        F.grouping_id().alias("lacks"), F.min("first").alias("payee_id"), F.max("last").alias("other"), F.sum("n").alias("n"))
    return _one_payee(groups.withColumn("sets", sets[F.col("lacks")]))


def balance_difference() -> F.Column:
    """What a payment's net lacks to gross less taxes; NULL without a net."""
    tax = lambda name: F.coalesce(name, F.lit(0).cast(MONEY))
    return F.col("gross") - tax("income_tax") - tax("social_security") - F.col("net")


def unbalanced_payments(payments: DataFrame) -> DataFrame:
    """The payments whose amounts don't add up, with their ``difference``."""
    return payments.withColumn("difference", balance_difference()).where("difference <> 0")


def income_statements(payments: DataFrame) -> DataFrame:
    """What each payee received and had withheld in each year.

    ``n_unbalanced`` counts payments whose amounts don't add up, ``n_no_net``
    those without a net amount, which can't be checked.
    """
    sums = [F.coalesce(total_of(c), F.lit(0).cast("decimal(38,2)")).alias(c) for c in ("gross", "income_tax", "social_security", "net")]
    return payments.groupBy("payee_id", F.col("pay_year").cast("int").alias("pay_year")).agg(
        F.count("*").alias("n"), *sums, F.count_if(balance_difference() != 0).alias("n_unbalanced"),
        F.count_if(F.col("net").isNull()).alias("n_no_net"))


def all_findings(payments: DataFrame) -> DataFrame:
    """Every finding of all six detectors: ``detector``, ``payee_id``, ``subject``
    (what it is about) and ``measure`` (how far it stands out)."""
    text = lambda *columns: F.concat_ws(" / ", *columns)
    found = {
        "geographic_spread": (detectors.geographic_spread(payments), "payee_id", F.lit("districts"), "n_districts"),
        "monthly_spikes": (detectors.monthly_spikes(payments, limit=None), "payee_id", text("period"), "ratio"),
        "yoy_jumps": (detectors.yoy_jumps(payments, limit=None), "payee_id", text("pay_year"), "factor"),
        "court_dominance": (detectors.court_dominance(payments, limit=None), "top_payee", text("district", "court"), "top_share"),
        "ticket_outliers": (detectors.ticket_outliers(payments, limit=None), "payee_id", text("court"), "ratio"),
        "repeated_cases": (detectors.repeated_cases(payments, limit=None), "payee_id", text("case_id"), "n"),
    }
    out = None
    for name, (rows, payee, subject, measure) in found.items():
        rows = rows.select(F.lit(name).alias("detector"), F.col(payee).alias("payee_id"), subject.alias("subject"),
                           F.col(measure).cast("double").alias("measure"))
        out = rows if out is None else out.unionByName(rows)
    return out


def findings_by_payee(findings: DataFrame, payments: DataFrame) -> DataFrame:
    """A profile of every payee with a finding: how many of each kind, and the
    payee's total over all payments."""
    kinds = [F.count_if(F.col("detector") == name).alias(name) for name in DETECTORS]
    totals = payments.groupBy("payee_id").agg(total_of("gross").alias("total"))
    n_detectors = F.count_distinct("detector").alias("n_detectors")
    return findings.groupBy("payee_id").agg(n_detectors, *kinds).join(totals, "payee_id").select(
        "payee_id", "n_detectors", *DETECTORS, "total")


# Reference SQL of the income statements.
INCOME_STATEMENTS_SQL = """
SELECT payee_id, pay_year, count(*) AS n,
       CAST(sum(gross) AS DECIMAL(38,2)) AS gross, CAST(coalesce(sum(income_tax), 0) AS DECIMAL(38,2)) AS income_tax,
       CAST(coalesce(sum(social_security), 0) AS DECIMAL(38,2)) AS social_security, CAST(coalesce(sum(net), 0) AS DECIMAL(38,2)) AS net,
       count(*) FILTER (WHERE net <> gross - coalesce(income_tax, 0) - coalesce(social_security, 0)) AS n_unbalanced,
       count(*) FILTER (WHERE net IS NULL) AS n_no_net
FROM payments GROUP BY payee_id, pay_year
"""
