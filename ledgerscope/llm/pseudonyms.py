"""Format-preserving pseudonyms for personal data in texts.

Card, phone and identity numbers, network addresses and dates are checked for
validity and replaced by others of the same format. A keyed Feistel network
permutes each format's values, so that equal values get equal pseudonyms in all
documents and different values different ones. Everything is a Spark
expression; no row leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.rows import text_of

ROUNDS = 8
# A tenth of all identity numbers is unused, so a number needs another turn that often.
IDENTITY_TURNS = 16

# How card numbers are written: in one piece or in the groups printed on cards.
# Of what may follow after a hyphen, only a short number is no part of it.
LONGER = r"-(?!\d{1,4}(?![\d-]))"
CARD_GROUPS = (r"(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{3}){3}|\d{6}[ -]\d{13}|\d{13,19})"
               rf"(?!\d|{LONGER})")

# What may be personal data, by kind; the first kind that matches at a place wins.
PATTERNS = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)+",
    "date": r"(?:\d{4}-\d{2}-\d{2}|\d{2}[/.]\d{2}[/.]\d{4})(?![\d/-]|\.\d)",
    "ip": r"\d{1,3}+(?:\.\d{1,3}+){3}(?![\d]|\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])",
    "identity": r"\d{3}-\d{2}-\d{4}(?![\d-])",
}
# Digits beside a card number belong to the match only if nothing else starts there.
GAP = f"[ -](?!{'|'.join(PATTERNS.values())}|{CARD_GROUPS})"
PATTERNS["card"] = rf"{CARD_GROUPS}(?:{GAP}\d{{1,6}}(?![/.]?\d|{LONGER}))?|\d(?:(?:{GAP})?\d){{12,18}}(?![\d-])"
# Letters and signs may stand right before a number, but no other number.
ANY = r"(?<!\d)(?<!\d[._%+-])(?:" + "|".join(PATTERNS.values()) + ")"

# Dates from 1900 to 2099, as days; their number is 17 times 4297.
FIRST_DAY, DATE_SIDES = "1900-01-01", (17, 4297)


def feistel(left: Column, right: Column, sides: tuple[Column | int, Column | int], key: str, undo: bool = False) -> Column:
    """Permute pairs of numbers below ``sides`` with a key.

    Each round adds a keyed hash of one number to the other, within its side.
    That can be undone, so different pairs stay different. Returns a struct
    with ``l`` and ``r``.
    """
    a, b = (F.lit(side).cast("long") if isinstance(side, int) else side.cast("long") for side in sides)
    sign = -1 if undo else 1

    def mixed(i: Column, value: Column, side: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), i, a, b, value), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), side)

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(state["l"] + sign * mixed(i, state["r"], a), a)).otherwise(state["l"]).alias("l"),
            F.when(even, state["r"]).otherwise(F.pmod(state["r"] + sign * mixed(i, state["l"], b), b)).alias("r"))

    rounds = range(ROUNDS)[::-1] if undo else range(ROUNDS)
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.array(*map(F.lit, rounds)), start, turn)


def permute_digits(digits: Column, key: str, undo: bool = False) -> Column:
    """Replace a string of 2 to 36 digits by another of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sides = tuple(F.pow(F.lit(10), n).cast("long") for n in (half, rest))
    mixed = feistel(F.left(digits, half), F.right(digits, rest), sides, key, undo)
    return _let(mixed, lambda m: F.concat(F.lpad(m["l"].cast("string"), half, "0"), F.lpad(m["r"].cast("string"), rest, "0")))


def pseudonym(found: Column, key: str) -> Column:
    """What stands in for a match of ``ANY``, itself where it isn't valid."""
    kind = F
    for name, pattern in PATTERNS.items():
        kind = kind.when(found.rlike(f"^(?:{pattern})$"), name)
    by_kind = {"email": _email, "date": _date, "ip": _address, "phone": _phone, "identity": _identity, "card": _card}

    def replaced(name: Column) -> Column:
        value = F
        for each, rule in by_kind.items():
            value = value.when(name == each, rule(found, key))
        return F.coalesce(value.otherwise(found), found)

    return _let(kind.otherwise("none"), replaced)


def pseudonymize_texts(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``.

    Returns ``doc_id``, ``text`` and ``n_replaced`` (long). A missing text
    comes back empty. ``key`` must be kept secret; as it is part of the plan,
    event logs must be, too.
    """
    texts = docs.select("doc_id", text_of("text").alias("text"))
    texts = texts.withColumn("found", F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))))
    texts = texts.withColumn("new", F.transform("found", lambda m: pseudonym(m, key)))
    between = F.split("text", ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, "new", lambda part, new: F.array(part, F.coalesce(new, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda differs: differs))
    return texts.select(
        "doc_id", F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.when(F.size("found") > 0, changed).otherwise(0).cast("long").alias("n_replaced"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order; separators stay."""
    before = lambda i: F.length(_digits(F.left(shape, i + 1)))
    return F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, before(i), F.lit(1))).otherwise(c)), "")


def _card(found: Column, key: str) -> Column:
    """Numbers with a right check digit (Luhn) get another number and its check digit.

    A security code or part of a date may follow the number. The groups alone
    are tried first, then all digits; the other way round for issuers whose
    numbers may have more than 16 digits. What isn't part of the number stays.
    """
    def total(digits: Column, doubled_from_end: int) -> Column:
        values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: _let(
            c.cast("int") * F.when(i % 2 == doubled_from_end, 2).otherwise(1), lambda v: v - F.when(v > 9, 9).otherwise(0)))
        return F.aggregate(values, F.lit(0), lambda a, v: a + v)

    def renumbered(number: Column) -> Column:
        digits = _digits(number)
        body = permute_digits(F.left(digits, F.length(digits) - 1), f"{key}:card")
        new = _refill(number, _let(body, lambda b: F.concat(b, F.pmod(-total(b, 0), F.lit(10)).cast("string"))))
        return F.concat(new, F.substring(found, F.length(number) + 1, F.length(found)))

    groups = F.regexp_extract(found, f"^{CARD_GROUPS}", 0)
    tried = F.when(found.rlike("^(5[06-8]|6)"), F.array(found, groups)).otherwise(F.array(groups, found))
    right = F.filter(tried, lambda number: F.length(_digits(number)).between(13, 19) & (total(_digits(number), 1) % 10 == 0))
    return F.get(F.transform(F.slice(right, 1, 1), renumbered), F.lit(0))


def _phone(found: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(found, r"^(\+\d{1,3})(?=\D)", 1)
    return _let(F.substring(found, F.length(code) + 1, F.length(found)), lambda rest: F.concat(
        code, _refill(rest, permute_digits(_digits(rest), f"{key}:phone"))))


def _identity(found: Column, key: str) -> Column:
    """Social security numbers; area 000, 666 and from 900 on are never given out.

    A number that falls there is permuted again. As that ends at the first one
    outside, different numbers still get different pseudonyms.
    """
    unused = "^(000|666|9)"
    again = lambda digits, turn: F.when((turn == 0) | digits.rlike(unused), permute_digits(digits, f"{key}:identity")).otherwise(digits)
    new = F.aggregate(F.sequence(F.lit(0), F.lit(IDENTITY_TURNS)), _digits(found), again)
    return F.when(~found.rlike(unused), _refill(found, new))


def _address(found: Column, key: str) -> Column:
    """Network addresses, as two numbers of two bytes."""
    def renumbered(parts: Column) -> Column:
        mixed = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (1 << 16, 1 << 16), f"{key}:ip")
        return F.when(F.array_max(parts) < 256, _let(mixed, lambda m: F.concat_ws(
            ".", F.floor(m["l"] / 256), m["l"] % 256, F.floor(m["r"] / 256), m["r"] % 256)))

    return _let(F.transform(F.split(found, r"\."), lambda part: part.cast("int")), renumbered)


def _date(found: Column, key: str) -> Column:
    """Calendar dates from 1900 to 2099; one day has one pseudonym in all formats.

    Where day/month/year is no date, month/day/year is tried, and the pseudonym
    written in that order. It may then read like that of another day.
    """
    separator = F.regexp_extract(found, r"^\d{2}([/.])", 1)
    read = lambda order: F.try_to_timestamp(F.translate(found, ".", "/"), F.lit(order))
    parsed = F.when(separator == "", F.try_to_timestamp(found, F.lit("yyyy-MM-dd"))).otherwise(
        F.coalesce(read("dd/MM/yyyy"), read("MM/dd/yyyy"))).cast("date")
    # A valid date with a second number above 12 has the month first.
    month_first = F.substring(found, 4, 2) > "12"

    def moved(day: Column) -> Column:
        mixed = feistel(F.floor(day / DATE_SIDES[1]), day % DATE_SIDES[1], DATE_SIDES, f"{key}:date")
        new = _let(mixed, lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), (m["l"] * DATE_SIDES[1] + m["r"]).cast("int")))
        return F.when(day.between(0, DATE_SIDES[0] * DATE_SIDES[1] - 1), F.when(
            separator == "", F.date_format(new, "yyyy-MM-dd")).otherwise(
            F.replace(F.when(month_first, F.date_format(new, "MM/dd/yyyy")).otherwise(F.date_format(new, "dd/MM/yyyy")),
                      F.lit("/"), separator)))

    return _let(F.datediff(parsed, F.lit(FIRST_DAY).cast("date")), moved)


def _email(found: Column, key: str) -> Column:
    """Letters and digits before the @ change, the rest stays. The new ones come
    from a keyed hash of the whole address in lower case."""
    name = F.substring_index(found, "@", 1)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def renamed(digest: Column) -> Column:
        drawn = lambda i: F.conv(F.substring(digest, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
        changed = F.transform(F.split(name, ""), lambda c, i: F.when(c.rlike("[0-9]"), (drawn(i) % 10).cast("string"))
                              .when(c.rlike("[a-z]"), F.substring(F.lit(letters), drawn(i) % 26 + 1, F.lit(1)))
                              .when(c.rlike("[A-Z]"), F.substring(F.lit(letters.upper()), drawn(i) % 26 + 1, F.lit(1))).otherwise(c))
        return F.concat(F.array_join(changed, ""), F.substring(found, F.length(name) + 1, F.length(found)))

    return _let(F.sha2(F.concat(F.lit(f"{key}:email:"), F.lower(found)), 512), renamed)
