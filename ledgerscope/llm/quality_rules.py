"""Readable rules that drop poor documents, learned from labelled statistics.

Each text is reduced to a few counts. Sequential covering then learns an
ordered list of rules, each a conjunction of thresholds such as
``symbols_per_word > 0.4``, from documents with known quality. The list is one
Spark conditional expression, so applying it costs a column.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.rows import text_of, words_of
from ledgerscope.session import materialize

WINDOW_WORDS = 3

# What rules may test: one count per unit of another, so that long and short texts compare.
MEASURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def measure(name: str) -> Column:
    """A measure's value from the fields of ``counts``."""
    count, unit = MEASURES[name]
    return F.col(f"counts.{count}") / F.greatest(F.col(f"counts.{unit}"), F.lit(1)).cast("double")


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``counts``, a struct of whole-text counts.

    ``n_words``, ``word_chars`` (characters within words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (with a word), ``n_dup_lines`` (lines equal to
    an earlier one) and ``n_repeat_words`` (words inside three-word windows that
    occur twice or more). A missing text counts as empty and gives zeros.

    Windows are compared by 64-bit hashes and sorted within the text, so that
    very long texts take time in proportion to their length. No row leaves its
    partition.
    """
    row = docs.select(F.struct("*").alias("row"), text_of(text).alias("text"))
    row = row.withColumns({
        "words": words_of(F.col("text")),
        "lines": F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
    row = row.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    row = row.withColumn("windows", F.slice(
        F.transform("hashes", lambda h, i: F.xxhash64(h, *(F.get("hashes", i + k) for k in range(1, WINDOW_WORDS)))),
        1, F.greatest(F.size("hashes") - WINDOW_WORDS + 1, F.lit(0))))
    # Sorted with their places, equal windows stand side by side.
    row = row.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    beside = lambda e, k: F.coalesce(F.get("sorted", k)["h"] == e["h"], F.lit(False))
    row = row.withColumn("repeated", F.sort_array(F.filter(
        F.transform("sorted", lambda e, k: F.when(beside(e, k - 1) | beside(e, k + 1), e["i"])),
        lambda i: i.isNotNull())))
    # Each repeated window adds the words up to the next one's start, three at most.
    covered = F.aggregate(
        F.transform("repeated", lambda i, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(
            F.get("repeated", k + 1) - i, F.lit(WINDOW_WORDS)))), F.lit(0).cast("long"), lambda a, n: a + n)
    # Exploding the one struct keeps filters on the counts above it: pushed below,
    # they would repeat the whole calculation.
    return row.select("row", F.explode(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words")))).alias("counts"))


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    n_words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    return (n_words < min_words) | (100 * repeated > max_repeat_percent * n_words)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = measure(self.measure)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class RuleList:
    """Ordered rules; the first whose conditions all hold rejects the text."""

    rules: tuple[tuple[Condition, ...], ...]

    def rejected_by(self) -> Column:
        """The text of the rule that rejects a row, NULL for rows that stay."""
        verdict = F
        for rule in self.rules:
            verdict = verdict.when(_all(rule), " and ".join(map(str, rule)))
        return verdict.otherwise(None) if self.rules else F.lit(None).cast("string")


def learn_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_rules: int = 8,
                max_conditions: int = 3, min_precision: float = 0.9, min_covered: int = 8) -> RuleList:
    """Learn which statistics mark documents of ``quality`` 0.

    At most ``max_labelled`` labelled documents are read, chosen by a hash of
    their ``doc_id``; documents and labels without one are left out. Two thirds
    of them grow rules, condition by condition, and one third prunes them:
    trailing conditions that don't make a rule more precise there are dropped,
    and a rule below ``min_precision`` ends the learning. Without labels of
    both kinds no rule is learned. Each step is one grouped count over
    thresholds, so that only a few hundred numbers reach the driver.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    known = with_counts(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("quality").alias("known_quality"))), "doc_id")
                        .select("doc_id", "text", "known_quality"))
    known = materialize(known.where(~base_failed()).select(
        (F.col("row.known_quality") == 0).alias("bad"), (F.pmod(F.xxhash64("row.doc_id", F.lit(1)), F.lit(3)) > 0).alias("grow"),
        *(measure(m).alias(m) for m in MEASURES)))
    splits = [i / 40 for i in range(41)]
    cuts = known.agg(*(F.percentile_approx(m, splits, 10_000).alias(m) for m in MEASURES)).first()
    if cuts[0] is None:
        return RuleList(())
    # Thresholds lie halfway between neighbouring values, clear of both.
    cuts = {m: [(a + b) / 2 for a, b in pairwise(sorted(set(cuts[m])))] for m in MEASURES}
    places = known.select("bad", "grow", F.array(*(_place(m, cuts[m]) for m in MEASURES)).alias("place"))
    places = materialize(places.groupBy("bad", "grow", "place").agg(F.count("*").alias("n")))

    rules: list[tuple[tuple[int, bool, int], ...]] = []
    while len(rules) < max_rules:
        left = places.where(~_any(rules))
        rule: tuple[tuple[int, bool, int], ...] = ()
        while len(rule) < max_conditions:
            better = _best_condition(left.where(F.col("grow") & _covers(rule)), cuts, min_covered)
            if not better:
                break
            rule += (better,)
        rule = _pruned(left.where("not grow"), rule, min_precision)
        if not rule:
            break
        rules.append(rule)
    names = list(MEASURES)
    return RuleList(tuple(tuple(Condition(names[m], above, cuts[names[m]][k]) for m, above, k in rule) for rule in rules))


def quality_filter(docs: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """``docs`` without the documents that fail the base limits or a learned
    rule, columns unchanged. See ``learn_rules`` for ``limits``."""
    rules = learn_rules(docs, labels, **limits)
    return with_counts(docs).where(~base_failed() & rules.rejected_by().isNull()).select("row.*")


def _place(name: str, cuts: list[float]) -> Column:
    """How many of the thresholds a row's measure exceeds."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: F.col(name) > cut))


def _all(rule) -> Column:
    condition = rule[0].column()
    for more in rule[1:]:
        condition = condition & more.column()
    return condition


def _covers(rule: tuple[tuple[int, bool, int], ...]) -> Column:
    """Which rows a rule over places covers: place > k means above threshold k."""
    condition = F.lit(True)
    for measure, above, k in rule:
        place = F.get("place", F.lit(measure))
        condition = condition & (place > k if above else place <= k)
    return condition


def _any(rules) -> Column:
    condition = F.lit(False)
    for rule in rules:
        condition = condition | _covers(rule)
    return condition


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], min_covered: int) -> tuple[int, bool, int] | None:
    """The threshold test that gains most precision on the growing rows, weighed
    by the bad documents it keeps; None if no test gains anything."""
    counts = rows.select(F.posexplode("place").alias("measure", "place"), "bad", "n").groupBy("measure", "place").agg(
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("n")).collect()
    best, gain = None, 0.0
    for measure, name in enumerate(cuts):
        own = [c for c in counts if c["measure"] == measure]
        bad, n = sum(c["bad"] for c in own), sum(c["n"] for c in own)
        for k in range(len(cuts[name])):
            for above in (True, False):
                inside = [c for c in own if (c["place"] > k) == above]
                bad_in, n_in = sum(c["bad"] for c in inside), sum(c["n"] for c in inside)
                if min_covered <= n_in < n and bad_in * (bad_in / n_in - bad / n) > gain:
                    best, gain = (measure, above, k), bad_in * (bad_in / n_in - bad / n)
    return best


def _pruned(rows: DataFrame, rule, min_precision: float):
    """The shortest start of ``rule`` with its best precision on the pruning
    rows; empty if that is below ``min_precision``."""
    if not rule:
        return ()
    starts = [rule[:k + 1] for k in range(len(rule))]
    counts = rows.agg(*(F.sum(F.when(_covers(s) & condition, F.col("n")).otherwise(0)).alias(f"{name}{k}")
                        for k, s in enumerate(starts) for name, condition in (("bad", F.col("bad")), ("all", F.lit(True))))).first()
    precision = [counts[f"bad{k}"] / counts[f"all{k}"] if counts[f"all{k}"] else 0.0 for k in range(len(starts))]
    best = max(range(len(starts)), key=lambda k: (precision[k], -k))
    return starts[best] if precision[best] >= min_precision else ()
