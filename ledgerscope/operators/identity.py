"""Identity: linkage keys, pseudonyms, roster linkage and the cohort.

Roster linkage compares a short hand-typed list against every payee name.
Exact matches are an equi-join on the normalized name. The remainder is
scored only against names that can still reach the cutoff of the
Ratcliff/Obershelp ratio ``2M / (a + b)``, where ``M`` characters match. ``M``
is at most the length of the shorter name, and at most the number of characters
that both names hold. Each roster name is expanded to its admissible lengths and
joined to the names on length; character counts then leave a handful of names
to score. Both bounds are exact, so no match is lost.
"""

from __future__ import annotations

import difflib
import string
from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import pseudonym
from ..functions.text import name_key, trim_unicode
from ..tables import bounded_broadcast, broadcast_if_bounded

MATCH_CUTOFF = 0.85
# A roster up to this many names has its length windows broadcast; larger
# ones join names on (length, salt) over SALTS tasks per length.
ROSTER_BROADCAST_LIMIT = 10_000
SALTS = 64

# Committee roles and their seniority (1 is the most senior); any other
# role text ranks 9.
ROLE_PRECEDENCE = {
    "Presidente": 1,
    "Vice-Presidente": 2,
    "Secretário Geral": 3,
    "Secretária Adjunta": 4,
    "Membro": 5,
}
OTHER_ROLE_PRECEDENCE = 9
PUBLIC_ROLE = "Membro"
PUBLIC_PRECEDENCE = 5
# Characters of normalized names that are counted one by one.
COUNTED = string.ascii_lowercase + " "


def normalize_names(payees: DataFrame) -> DataFrame:
    """``name_norm`` of every payee: NFKD, marks dropped, lower-case, single-spaced."""
    return payees.select("payee_id", name_key(F.col("name")).alias("name_norm"))


def pseudonymize(payees: DataFrame, salt: str) -> DataFrame:
    """The salted pseudonym of each payee's normalized name."""
    return payees.select("payee_id", "name",
                         pseudonym(name_key(F.col("name")), salt).alias("pseudonym"))


def identity_audit(payees: DataFrame) -> DataFrame:
    """Number of identities and of those seen with more than one tax mask."""
    return payees.agg(F.count(F.lit(1)).alias("n_payees"),
                      F.count_if(F.size("tax_masks") > 1).alias("n_multi_mask"))


def character_counts(text) -> "F.Column":
    """How often each of ``COUNTED`` occurs in a text, and all other characters together."""
    counts = [F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in COUNTED]
    return F.array(*counts, F.length(F.translate(text, COUNTED, "")))


def may_reach(cutoff: float, a, b, a_counts, b_counts) -> "F.Column":
    """Whether two texts share enough characters for a ratio of ``cutoff``."""
    shared = reduce(add, (F.least(F.get(a_counts, F.lit(i)), F.get(b_counts, F.lit(i))) for i in range(len(COUNTED) + 1)))
    return 2 * shared >= F.lit(cutoff) * (F.length(a) + F.length(b)) - F.lit(1e-9)


@F.pandas_udf(T.DoubleType())
def name_similarity(candidate: pd.Series, query: pd.Series) -> pd.Series:
    """Ratcliff/Obershelp ratio with the candidate as first sequence.

    Rows are scored grouped by query, so each query's matcher index is built
    once per batch.
    """
    out = pd.Series(0.0, index=candidate.index, dtype="float64")
    for q, idx in candidate.groupby(query, sort=False).groups.items():
        matcher = difflib.SequenceMatcher(None)
        matcher.set_seq2(q)
        for i in idx:
            matcher.set_seq1(candidate[i])
            out[i] = matcher.ratio()
    return out


def _length_window(cutoff: float):
    """Admissible candidate lengths for a roster name of length ``a``."""
    a = F.length("name_norm")
    lo = F.ceil(a * F.lit(cutoff / (2 - cutoff)) - F.lit(1e-9))
    hi = F.floor(a * F.lit((2 - cutoff) / cutoff) + F.lit(1e-9))
    return F.sequence(F.greatest(lo, F.lit(1)).cast("int"), F.greatest(hi, F.lit(1)).cast("int"))


def similar_pairs(rest: DataFrame, names: DataFrame, cutoff: float, n_roster: int) -> DataFrame:
    """Roster rows (``roster_seq``, ``name_norm``) with every name ``cand`` whose
    length and characters leave a ratio of ``cutoff`` possible."""
    windows = rest.select("roster_seq", "name_norm", character_counts(F.col("name_norm")).alias("_counts"),
                          F.explode(_length_window(cutoff)).alias("_len"))
    cands = names.withColumns({"_len": F.length("cand"), "_cand_counts": character_counts(F.col("cand"))})
    if n_roster <= ROSTER_BROADCAST_LIMIT:
        pairs = cands.join(F.broadcast(windows), "_len", "inner")
    else:
        # Few distinct lengths would put all names of one length in one
        # task; spreading each length over SALTS tasks keeps every pair once.
        salted = windows.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        pairs = cands.withColumn("_salt", F.pmod(F.xxhash64("cand"), F.lit(SALTS)).cast("int")) \
            .join(salted, ["_len", "_salt"], "inner")
    return pairs.where(may_reach(cutoff, F.col("name_norm"), F.col("cand"), F.col("_counts"), F.col("_cand_counts"))) \
        .drop("_len", "_salt", "_counts", "_cand_counts")


def match_roster(roster: DataFrame, payees: DataFrame, cutoff: float = MATCH_CUTOFF) -> DataFrame:
    """Each non-blank roster name linked to a payee: 'exact' on the normalized
    name, else 'fuzzy' to the best-scoring name at or above ``cutoff`` (ties
    to the greatest name), else 'not_found'. Namesakes resolve to the
    smallest payee_id of the name. A public edition of payees carries no
    names, so nothing can be linked and the result is empty."""
    if not has_names(payees):
        return roster.limit(0).select(
            F.col("roster_seq").cast("long"), "role", F.col("name").alias("input_name"),
            F.lit(None).cast("string").alias("payee_id"), F.lit(None).cast("string").alias("matched_name"),
            F.lit(None).cast("string").alias("method"))
    r = roster.where(trim_unicode(F.col("name")) != "").select(
        "roster_seq", "role", F.col("name").alias("input_name"),
        name_key(F.col("name")).alias("name_norm"))
    n_roster = roster.count()
    r = broadcast_if_bounded(r, n_roster)
    names = payees.select("payee_id", "name", name_key(F.col("name")).alias("cand")) \
        .groupBy("cand").agg(F.min_by(F.struct("payee_id", "name"), F.col("payee_id")).alias("p"))

    exact = r.join(names.withColumnRenamed("cand", "name_norm"), "name_norm", "inner") \
        .select("roster_seq", F.col("p.payee_id").alias("payee_id"), F.col("p.name").alias("matched_name"),
                F.lit("exact").alias("method"))
    rest = r.join(exact.select("roster_seq"), "roster_seq", "left_anti")
    scored = similar_pairs(rest, names, cutoff, n_roster).withColumn("_score", name_similarity(F.col("cand"), F.col("name_norm"))) \
        .where(F.col("_score") >= F.lit(cutoff))
    fuzzy = scored.groupBy("roster_seq").agg(
        F.max_by("p", F.struct("_score", "cand")).alias("p")) \
        .select("roster_seq", F.col("p.payee_id").alias("payee_id"), F.col("p.name").alias("matched_name"),
                F.lit("fuzzy").alias("method"))
    found = exact.unionByName(fuzzy)
    out = r.join(found, "roster_seq", "left")
    return out.select(
        F.col("roster_seq").cast("long"), "role", "input_name", "payee_id", "matched_name",
        F.coalesce(F.col("method"), F.lit("not_found")).alias("method"))


def match_summary(matches: DataFrame) -> DataFrame:
    """Linkage counts by method."""
    return matches.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("method") == "exact").alias("n_exact"),
        F.count_if(F.col("method") == "fuzzy").alias("n_fuzzy"),
        F.count_if(F.col("method") == "not_found").alias("n_not_found"),
    )


def role_precedence(role) -> "F.Column":
    """Seniority of a role text; unknown roles rank last."""
    lookup = F.create_map(*[x for k, v in ROLE_PRECEDENCE.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, role), F.lit(OTHER_ROLE_PRECEDENCE)).cast("int")


def resolve_cohort(matches: DataFrame) -> DataFrame:
    """One row per matched payee with its most senior role (first listed on ties)."""
    m = matches.where(F.col("method") != "not_found").withColumn("precedence", role_precedence(F.col("role")))
    best = m.groupBy("payee_id").agg(
        F.min_by(F.struct("role", "precedence"), F.struct("precedence", "roster_seq")).alias("b"))
    return best.select("payee_id", F.col("b.role").alias("role"), F.col("b.precedence").cast("int").alias("precedence"))


def attach_names(df: DataFrame, payees: DataFrame, id_col: str = "payee_id") -> DataFrame:
    """``df`` with each row's real name (NULL for unknown ids).

    Payees are first cut down to the ids ``df`` holds (a semi-join with the
    small side broadcast), so the name table is never shuffled whole. On a
    public edition, whose payees carry no names, ``df`` is returned unchanged.
    """
    if not has_names(payees):
        return df
    ids = bounded_broadcast(df.select(F.col(id_col).alias("payee_id")).distinct())
    named = payees.join(ids, "payee_id", "left_semi").select(
        F.col("payee_id").alias("_nid"), F.col("name"))
    out = df.join(named, df[id_col] == named["_nid"], "left").drop("_nid")
    return out


def mask_roles(cohort: DataFrame) -> DataFrame:
    """Public view: every role reads as plain member, numbered by precedence.

    The committee is a short list, so the numbering window is cheap.
    """
    order = Window.orderBy(F.col("precedence"), F.col("payee_id"))
    return cohort.select("payee_id", F.lit(PUBLIC_ROLE).alias("role"),
                         F.row_number().over(order).cast("int").alias("seq"))


def public_cohort(cohort: DataFrame) -> DataFrame:
    """The cohort as published: role and precedence masked."""
    return cohort.select("payee_id", F.lit(PUBLIC_ROLE).alias("role"),
                         F.lit(PUBLIC_PRECEDENCE).cast("int").alias("precedence"))


def has_names(payees: DataFrame) -> bool:
    """Whether ``payees`` is the private edition (it carries names)."""
    return "name" in payees.columns


def link_committee_roster(roster: DataFrame, payees: DataFrame, cohort: DataFrame | None = None,
                          cutoff: float = MATCH_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """The new cohort from the roster, and the linkage counts.

    On a public edition without names nothing can match; the stored cohort
    is kept.
    """
    if not has_names(payees):
        empty = roster.limit(0).select(F.lit(0).cast("long").alias("n"))
        kept = cohort if cohort is not None else roster.limit(0).select(
            F.lit(None).cast("string").alias("payee_id"), F.lit(None).cast("string").alias("role"),
            F.lit(None).cast("int").alias("precedence"))
        return kept, empty
    matches = match_roster(roster, payees, cutoff)
    return resolve_cohort(matches), match_summary(matches)




# Reference SQL of the identity reports that need no Unicode folding.

IDENTITY_AUDIT_SQL = """
SELECT count(*) AS n_payees, count(*) FILTER (WHERE len(tax_masks) > 1) AS n_multi_mask FROM payees
"""

MASK_ROLES_SQL = """
SELECT payee_id, 'Membro' AS role, CAST(row_number() OVER (ORDER BY precedence, payee_id) AS INTEGER) AS seq
FROM cohort
"""

ATTACH_NAMES_SQL = """
SELECT c.payee_id, c.role, c.precedence, p.name FROM cohort c LEFT JOIN payees p USING (payee_id)
"""
