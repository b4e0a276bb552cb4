"""Finding personal data in texts, in DataFrame operations only.

A pattern per kind proposes spans, a validator confirms them (address parts,
the Luhn sum of cards, mod-97 of bank accounts, digit counts), and words before
a span adjust its score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2
ACCEPTED = 0.5


@dataclass(frozen=True)
class Kind:
    """score: of a valid span without context. context: words that raise it. only_if: cheap test for a text."""
    pattern: str
    valid: object
    score: float
    context: str
    only_if: str


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _count_between(low: int, high: int):
    return lambda span: F.length(_digits(span)).between(low, high)


def luhn(span: Column) -> Column:
    """Every second digit from the right counts double, 9 less if that passes 9; the sum ends in 0."""
    digits = F.split(F.reverse(_digits(span)), "")
    values = F.transform(digits, lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def mod_97(span: Column) -> Column:
    """The first four characters go last, letters count 10 to 35; the number leaves 1 when divided by 97."""
    moved = F.split(F.concat(F.substring(span, 5, 1000), F.substring(span, 1, 4)), "")
    letter = lambda c: F.ascii(c) >= ord("A")
    return F.aggregate(moved, F.lit(0), lambda rest, c: F.when(
        letter(c), (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97)) == 1


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Repetitions are possessive: none needs to give back, and very long runs must not recurse.
BASE_KINDS = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  lambda span: F.lit(True), 0.8, "mail|contact|write", "@"),
    "ip": Kind(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
               lambda span: span.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.6, r"\bip\b|address|host|server", "."),
    # Only from the start of a digit sequence, and only with 13 to 19 digits: most numbers are no candidates.
    "card": Kind(r"(?<![0-9])(?<![0-9][\x20-])(?=[0-9](?:[\x20-]?[0-9]){12})(?![0-9](?:[\x20-]?[0-9]){19})"
                 r"[0-9]++(?:[\x20-][0-9]++)*+",
                 lambda span: F.length(_digits(span)).between(13, 19) & luhn(span), 0.7,
                 "card|credit|visa|pay", ""),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", _count_between(9, 15), 0.6, "phone|call|tel|mobile", "+"),
}
ADDED_KINDS = {
    "iban": Kind(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])", mod_97, 0.8,
                 "iban|account|bank", ""),
    "ssn": Kind(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _count_between(9, 9), 0.4,
                "ssn|social security", "-"),
}


def find_spans(text: Column, name: str, kind: Kind) -> Column:
    """An array of ``kind, start, end, score``: the valid spans of one kind, places in code points."""
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(hits))
    pairs = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"))
    none = F.array().cast("array<struct<start:int,end:int,hit:string>>")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), place)["spans"]

    def scored(span: Column) -> Column:
        low = F.greatest(F.lit(0), span["start"] - CONTEXT_CHARS)
        before = F.lower(F.substring(text, low + 1, span["start"] - low))
        bonus = F.when(before.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        (kind.score + bonus).alias("score"))

    found = F.transform(F.filter(placed, lambda span: kind.valid(span["hit"])), scored)
    possible = text.rlike("[0-9]") if name != "email" else F.lit(True)
    if kind.only_if:
        possible = F.contains(text, F.lit(kind.only_if)) & possible
    return F.when(possible, found).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, base, added`` of every whole text: arrays of ``kind, start, end, score``.

    base holds the valid spans of BASE_KINDS; added those of ADDED_KINDS whose
    score reaches ACCEPTED.  Spans are ordered by kind, then start; a kind's
    spans do not overlap.  A NULL text counts as empty.
    """
    text = F.col("text")
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = F.concat(*[find_spans(text, name, kind) for name, kind in BASE_KINDS.items()])
    added = F.concat(*[find_spans(text, name, kind) for name, kind in ADDED_KINDS.items()])
    return found.select("doc_id", base.alias("base"),
                        F.filter(added, lambda span: span["score"] >= ACCEPTED).alias("added"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts per kind, and all spans as text ``kind:start:end``, with the scores in the same order."""
    found = find_personal_data(documents)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    every = F.concat("base", "added")
    return found.select("doc_id", *[count(name) for name in BASE_KINDS], F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(every).alias("spans"), F.transform(every, lambda s: s["score"]).alias("scores"))
