"""Find personal data: patterns propose spans, checksums confirm them, context scores them.

Everything is a column expression.  Each pattern is written so that it reads a
text once: it starts only where a run of its characters starts or where the
last match ended, and never gives characters back that could not help.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocitas.llm.common import placed_matches, text_after, text_before, text_or_empty

SPAN = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"

# Length of a bank account number by its country, which its first two letters name.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "AX DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE GG IE IM JE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_ACCOUNTS = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``needs``: text without a match of this short pattern has none of the kind.
    ``score``: confidence in a confirmed span; ``context`` words near it add to it.
    ``group``: the group of ``pattern`` that holds the span.  It starts where the
    match does; in a look-ahead it may overlap the next one, so none hides another.
    """

    name: str
    pattern: str
    needs: str
    score: float
    context: str
    group: int = 0


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, r"mail|contact|write|address"),
    Kind("ip", r"[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.6, r"\bip\b|host|server|login|client"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9]", 0.7, r"card|visa|master|credit|pay|debit"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, r"phone|call|tel|mobile|fax|whatsapp"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=({_ACCOUNTS})(?![A-Za-z0-9]))[A-Z]{{2}}", r"[A-Z]{2}[0-9]{2}", 0.8, r"iban|bank|account|transfer|konto", group=1),
]
CONTEXT_CHARS = 40


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second digit counts double."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(doubled(c.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0))) % 10 == 0


def _mod97(account: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1 modulo 97."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda a, c: F.when(c == "", a).otherwise((a * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})){3}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod97(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed matches of one kind with their places, in code points."""
    near = lambda s: F.concat(text_before(text, s["start"], CONTEXT_CHARS), F.lit(" "), text_after(text, s["end"], CONTEXT_CHARS))
    score = lambda s: F.when(F.lower(near(s)).rlike(kind.context), (1 + kind.score) / 2).otherwise(kind.score)
    scored = F.transform(
        F.filter(placed_matches(text, kind.pattern, kind.group), lambda s: _confirmed(kind.name, s["value"])),
        lambda s: F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), score(s).alias("score")),
    )
    return F.when(text.rlike(kind.needs), scored)


def find_personal_data(docs: DataFrame, *, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with ``personal_data``: spans (kind, start, end, value, score), by kind and then start.

    ``start`` and ``end`` count code points, end exclusive.  A span must pass
    its kind's check (address parts up to 255, card numbers by Luhn, bank
    accounts by mod-97, phone numbers by their digits).  Words of its context
    near it raise its score; spans below ``min_score`` are left out.  Null and
    empty texts have an empty list.  Spans of different kinds may overlap.  An
    existing ``personal_data`` column is replaced.
    """
    own = docs.withColumn("_text", text_or_empty(text))
    own = own.withColumns({f"_{k.name}": _spans(F.col("_text"), k) for k in KINDS})
    every = F.concat(*[F.coalesce(F.col(f"_{k.name}"), F.array().cast(SPAN)) for k in KINDS])
    return own.withColumn("personal_data", F.filter(every, lambda s: s["score"] >= min_score)).drop("_text", *[f"_{k.name}" for k in KINDS])


def mask_personal_data(docs: DataFrame, *, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind, such as ``<EMAIL>``.

    Of overlapping spans the one that starts first is masked, then the rest of
    the other.  Null texts stay null.
    """
    found = find_personal_data(docs, text=text, min_score=min_score)
    in_order = F.array_sort(F.transform("personal_data", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    body = F.col(text)
    masked = F.aggregate(
        in_order,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.concat(a["out"], F.substring(body, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0))), F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("out"),
            )
        ),
        lambda a: F.concat(a["out"], F.substring(body, a["at"] + 1, F.length(body))),
    )
    return found.withColumn(text, F.when(F.size("personal_data") > 0, masked).otherwise(body)).drop("personal_data")
