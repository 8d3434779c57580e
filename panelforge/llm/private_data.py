"""Personal data in texts: patterns propose spans, checksums confirm them, context words weigh them.

Positions come from cutting the text at the matches: the pieces between them and the matches
themselves add up to the offsets. All of it is Spark's own string and array functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.expressions import let
from panelforge.llm.tables import whole_text

LOCAL = "[A-Za-z0-9._%+-]"
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
NEAR = 40
#: Countries by the length of their account numbers, which leaves no doubt where a number ends.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, names in IBAN_LENGTHS.items())


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check: every second digit from the right counts double."""

    def value(number: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(place % 2 == 0, doubled).otherwise(digit)

    return let(
        digits(match), lambda n: F.aggregate(F.sequence(F.lit(1), F.length(n)), F.lit(0), lambda a, k: a + value(n, k)) % 10 == 0
    )


def mod_97(match: Column) -> Column:
    """Whether an account number passes mod 97: its first four characters move to the end, letters
    count as 10 to 35, and the number leaves 1."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` is a cheap test that every text with a match passes. A match
    that passes ``valid`` scores ``score``, plus ``bonus`` with one of the ``context`` words within
    ``NEAR`` characters before it; it counts from 1 on."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""
    bonus: float = 0.5


# The possessive patterns find the same matches as greedy ones, in time that stays proportional to
# the text. A new match may start right behind the last one (\G) or at the start of a stretch.
BASE = (
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True)),
    Kind("ip", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", lambda m: F.when(F.length(digits(m)).between(16, 19), luhn(m)).otherwise(False)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(digits(m)).between(8, 15)),
)
MORE = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", mod_97),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.6,
        r"\b(?:ssn|social|security|tax|insurance|id|identity|passport)\b",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
        "[0-9]{3}[ .-][0-9]{4}",
        lambda m: F.lit(True),
        0.6,
        r"\b(?:phone|tel|telephone|call|mobile|cell|fax|contact)\b",
    ),
)


def _cut(text: Column, kind: Kind) -> tuple[Column, Column]:
    return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)


def _before(matches: Column, gaps: Column, k: Column) -> Column:
    """The last ``NEAR`` characters before match ``k``, earlier matches included."""
    first, n = F.greatest(k - NEAR, F.lit(0)) + 1, F.least(k, F.lit(NEAR))  # no match is empty
    earlier = F.zip_with(F.slice(gaps, first, n), F.slice(matches, first, n), lambda gap, match: F.concat(F.right(gap, F.lit(NEAR)), match))
    return F.right(F.concat(F.array_join(earlier, ""), F.get(gaps, k)), F.lit(NEAR))


def _counts(kind: Kind, matches: Column, gaps: Column, k: Column) -> Column:
    match = F.get(matches, k)
    if kind.score >= 1:
        return kind.valid(match)
    near = F.lower(_before(matches, gaps, k)).rlike(kind.context)
    return kind.valid(match) & (F.lit(kind.score) + F.when(near, kind.bonus).otherwise(0.0) >= 1)


def find_kind(text: Column, kind: Kind) -> Column:
    """Spans (start, end) of one kind in code points, end exclusive, leftmost first."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def places(matches: Column, gaps: Column) -> Column:
        def add(state: Column, k: Column) -> Column:
            start = state["at"] + F.length(F.get(gaps, k))
            end = start + F.length(F.get(matches, k))
            span = F.array(F.struct(start.alias("start"), end.alias("end")))
            return F.struct(
                end.alias("at"),
                F.when(_counts(kind, matches, gaps, k), F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
            )

        begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), begin, add, lambda s: s["spans"])

    matches, gaps = _cut(text, kind)
    found = let(matches, lambda m: F.when(F.size(m) == 0, none).otherwise(let(gaps, lambda g: places(m, g))))
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def _hidden(text: Column, kinds: tuple[Kind, ...]) -> Column:
    """The text with what the kinds match blotted out at equal length."""
    for kind in kinds:
        text = replace_kind(text, kind, lambda m: F.repeat(F.lit("\0"), F.length(m)))
    return text


def replace_kind(text: Column, kind: Kind, by: Callable[[Column], Column]) -> Column:
    """The text with each confirmed match of a kind replaced."""

    def joined(matches: Column, gaps: Column) -> Column:
        def piece(gap: Column, k: Column) -> Column:
            match = F.get(matches, k)
            return F.when(match.isNull(), gap).otherwise(F.concat(gap, F.when(_counts(kind, matches, gaps, k), by(match)).otherwise(match)))

        return F.array_join(F.transform(gaps, piece), "")

    def replaced(whole: Column) -> Column:
        matches, gaps = _cut(whole, kind)
        found = let(matches, lambda m: F.when(F.size(m) == 0, whole).otherwise(let(gaps, lambda g: joined(m, g))))
        return F.when(whole.rlike(kind.hint), found).otherwise(whole)

    return let(text, replaced)


def find_private_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id and, for each kind, its spans (start, end) in code points.

    The base kinds (email, ip, card, phone) are found independently and may overlap; the others are
    looked for in what the base kinds leave. Null and empty texts have no span.
    """
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    base = rows.select("id", "text", *[find_kind(F.col("text"), k).alias(k.name) for k in BASE])
    some = F.col("text").rlike("[0-9]{2}")
    rest = base.withColumn("rest", F.when(some, _hidden(F.col("text"), BASE)).otherwise(""))
    return rest.select(
        F.col("id").alias(id_column), *[k.name for k in BASE], *[find_kind(F.col("rest"), k).alias(k.name) for k in MORE]
    )


def mask_private_data(text: Column) -> Column:
    """The text with each confirmed span replaced by its kind, as in ``<EMAIL>``.

    Until all kinds are found, a noncharacter (U+FDD0 onwards) stands for each span, as the name of a kind
    would count as a context word for the next one. Noncharacters of the text itself are dropped.
    """
    kinds = (*BASE, *MORE)
    marks = [chr(0xFDD0 + k) for k in range(len(kinds))]
    text = F.translate(text, "".join(marks), "")
    for kind, mark in zip(kinds, marks, strict=True):
        text = replace_kind(text, kind, lambda m, mark=mark: F.lit(mark))
    for kind, mark in zip(kinds, marks, strict=True):
        text = F.replace(text, F.lit(mark), F.lit(f"<{kind.name.upper()}>"))
    return text


def span_list(kinds: tuple[str, ...]) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, in the order of the kinds."""

    def named(kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(named, kinds)), ",")
