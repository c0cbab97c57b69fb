"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything runs as Spark expressions.  The patterns never give back what they
have taken, so no text makes them slow or deep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    # A local part starts where its run of characters starts, or where the last address ended.
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
}
# A text without this character has no span of the kind.
NEEDED = {"email": "@", "phone": "+"}
# Score of a confirmed span without helpful words around it.
BASE_SCORE = {"email": 0.8, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_SCORE = 0.2
CONTEXT_CHARS = 40
# Words near a span that speak for its kind, in English, French, German and Spanish.
CONTEXT = {
    "email": r"(?i)mail|contact|correo|kontakt",
    "ip": r"(?i)\bip\b|server|host|address|adresse",
    "card": r"(?i)card|carte|karte|tarjeta|visa|credit",
    "phone": r"(?i)phone|tel|call|mobile|fax|ruf",
    "iban": r"(?i)iban|bank|account|konto|compte|cuenta",
}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    weighed = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, d * 2 - 9).otherwise(d * 2)))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number passes the ISO 7064 check: 1 modulo 97 with its first four characters moved to the end."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.when(c == "", 0).otherwise(F.conv(c, 36, 10).cast("int")))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.char_length(_digits(match)).between(13, 19) & luhn(_digits(match))
    if kind == "phone":
        return F.char_length(_digits(match)).between(9, 15)
    return mod97(match) if kind == "iban" else F.lit(True)


def running_sum(values: Column) -> Column:
    """The sums of all beginnings of an array, in a number of passes that grows with the logarithm of its size."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values).cast("double"))).cast("int"))

    def add(sums: Column, step: Column) -> Column:
        reach = F.pow(F.lit(2.0), step).cast("int")
        return F.transform(sums, lambda x, i: x + F.when(i >= reach, F.get(sums, i - reach)).otherwise(0))

    return F.aggregate(passes, values, add)


def _spans(text: Column, kind: str) -> Column:
    pattern = PATTERNS[kind]
    none = F.array().cast("array<struct<kind:string,start:int,end:int,text:string,score:double>>")

    def placed(found: Column) -> Column:
        matches, between = found["matches"], found["between"]
        steps = F.transform(between, lambda gap, i: F.char_length(gap) + F.when(
            i > 0, F.char_length(F.get(matches, i - 1))).otherwise(0))

        def spans(starts: Column) -> Column:
            def span(match: Column, i: Column) -> Column:
                near = F.concat(F.right(F.get(between, i), F.lit(CONTEXT_CHARS)), F.lit(" "),
                                F.left(F.get(between, i + 1), F.lit(CONTEXT_CHARS)))
                score = F.lit(BASE_SCORE[kind]) + F.when(near.rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
                start = F.get(starts, i)
                return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.char_length(match)).alias("end"),
                                match.alias("text"), F.least(score, F.lit(1.0)).alias("score"))

            return F.filter(F.transform(matches, span), lambda s: _confirmed(kind, s["text"]))

        return F.element_at(F.transform(F.array(running_sum(steps)), spans), 1)

    def located(matches: Column) -> Column:
        both = F.array(F.struct(matches.alias("matches"), F.split(text, pattern, -1).alias("between")))
        return F.when(F.size(matches) == 0, none).otherwise(F.element_at(F.transform(both, placed), 1))

    # Lists of one element, so that each step is computed only once.
    found = F.element_at(F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), located), 1)
    return F.when(F.contains(text, F.lit(NEEDED[kind])), found).otherwise(none) if kind in NEEDED else found


def personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of each document: ``doc_id`` and ``spans``.

    A span has ``kind`` (email, ip, card, phone, iban), ``start`` and ``end``
    in code points (end exclusive), ``text`` and ``score`` (0 to 1).  Spans
    stand by kind in that order, then by start.  Null and empty texts have none.
    Every row of ``docs`` gives one row; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.concat(*[_spans(text, kind) for kind in PATTERNS]).alias("spans"))
