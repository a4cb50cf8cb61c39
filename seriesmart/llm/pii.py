"""Personal data in texts: regular expressions propose spans, checksums confirm them and
context words nearby adjust their score.

Everything runs as DataFrame expressions inside the scan, with no shuffle. Patterns use
possessive quantifiers and look-behinds, so that a search is linear in the text even on
very long runs of digits or letters.

Defined results for odd input: a null text counts as empty; an empty text has no spans;
offsets count code points; rows are handled one by one, so repeated rows give repeated
results and other columns pass through untouched.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.tables import number_of, numbered, renamed

CONTEXT_CHARS = 40
MIN_SCORE = 0.6
CONTEXT_SCORE = 0.4
AGAINST_SCORE = -0.2
#: What stands between the numbers of a list: no letters, but for a word such as "and".
LIST_GAP = r"(?i)^\P{L}*+(?:(?:and|or|und|oder|y|o|et|ou)\b\P{L}*+)?\z"
#: Characters of an account number without spaces, by the country codes that prescribe them.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_BLOCK = 512


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn_valid(hit: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.transform(F.split(F.reverse(_digits(hit)), ""), lambda d: d.try_cast("int"))
    weighted = F.transform(
        digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)
    )
    total = F.aggregate(weighted, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
    return F.length(_digits(hit)).between(12, 19) & (total % 10 == 0)


def mod97_valid(hit: Column) -> Column:
    """An account number whose rearranged value leaves 1 when divided by 97."""
    compact = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    return (
        F.aggregate(
            F.filter(F.split(turned, ""), lambda c: c != ""),
            F.lit(0),
            lambda a, c: F.when(c.rlike("[0-9]"), (a * 10 + c.try_cast("int")) % 97)
            .otherwise((a * 100 + F.ascii(c) - 55) % 97),
        )
        == 1
    )


def account_number(hit: Column) -> Column:
    """The account number that `hit` begins with, without the words after it; null if there is none.

    Its length is the one that its country prescribes. For other country codes it is the longest
    part that mod 97 confirms.
    """
    known = "|".join(ACCOUNT_LENGTHS.values())
    lengths = "|".join(f"(?:{codes}).{{{n - 2}}}" for n, codes in ACCOUNT_LENGTHS.items())
    words = F.split(hit, " ")
    parts = F.transform(
        F.sequence(F.size(words), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    return F.get(F.filter(parts, lambda p: F.replace(p, F.lit(" "), F.lit("")).rlike(
        rf"^(?:{lengths}|(?!{known}).{{{min(ACCOUNT_LENGTHS)},}})$") & mod97_valid(p)), F.lit(0))


def ip_valid(hit: Column) -> Column:
    """Four parts of at most 255, leading zeros allowed."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")


def phone_valid(hit: Column) -> Column:
    return F.length(_digits(hit)).between(9, 15)


#: Words that name other numbers of the same form.
_GOODS = r"(?i)\b(?:isbn|serial|part n(?:o|umber))\b"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it is proposed, confirmed and scored.

    `needs` is a substring or character class without which no match is possible.
    `context` lists words that raise the score when they stand shortly before a span, or
    before the list of such spans that it belongs to; `against` lists words that lower it when
    they stand shortly before. Spans that score less than MIN_SCORE are left out.
    `part` gives the part of a match that is the span, or null.
    `step` is set where matches can overlap: the pattern's first group, looked ahead at, is
    the match, and the search goes on after its first `step` characters.
    """

    name: str
    pattern: str
    needs: str
    score: float
    valid: Callable[[Column], Column] | None = None
    context: str | None = None
    against: str | None = None
    part: Callable[[Column], Column] | None = None
    step: int | None = None

    def passed(self, hit: Column) -> Column:
        """Characters after which the search goes on."""
        return F.lit(self.step) if self.step else F.length(hit)


# Kinds that stand on their own: their format or checksum is evidence enough.
PLAIN_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", 0.9,
    ),
    Kind("ip", r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", 0.6, ip_valid),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", 0.8, luhn_valid),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, phone_valid),
)
# Kinds confirmed by mod 97, or reported only near words that name them.
CONTEXT_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])))[A-Z0-9]{4}",
        "[A-Z]{2}[0-9]{2}", 0.8, part=account_number, step=4,
    ),
    Kind(
        "local_phone", r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", "[0-9]{4}", 0.3,
        context=r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|teléfono|téléphone)\b", against=_GOODS,
    ),
    Kind(
        "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]{4}", 0.3,
        context=r"(?i)\b(?:ssn|social security|national id|tax id)\b", against=_GOODS,
    ),
    Kind(
        "credential", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+", "(?i)token|secret|passw|key", 0.3,
        context=r"(?i)(?:token|secret|passw(?:or)?d|(?:api|access|private)[ _-]?key)\b",
        against=r"(?i)\b(?:commit|checksum|sha-?[0-9]*|md5|version)\b",
    ),
)


def _running(values: Column, join: Callable[[Column, Column], Column] = operator.add) -> Column:
    """Inclusive running sums (or maxima, by `join`) of an array<bigint> without negative values,
    folded in blocks so that a text with very many matches doesn't copy one growing array per match."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<bigint>").alias("sums"))

    def within(block: Column) -> Column:
        return F.aggregate(block, start, lambda a, x: F.struct(
            join(a["total"], x).alias("total"), F.concat(a["sums"], F.array(join(a["total"], x))).alias("sums")))

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int")),
        lambda b: within(F.slice(values, b * _BLOCK + 1, _BLOCK)),
    )
    return F.aggregate(blocks, start, lambda a, b: F.struct(
        join(a["total"], b["total"]).alias("total"),
        F.concat(a["sums"], F.transform(b["sums"], lambda s: join(s, a["total"]))).alias("sums")))["sums"]


def _near_words(words: str, hits: Column, gaps: Column) -> Column:
    """array<boolean>: whether one of the words stands in the CONTEXT_CHARS before each match.

    The text before a match is put together from the matches and gaps before it, as cutting it
    from the whole text would read that text once per match. Matches of these kinds have 11
    characters at least, so the last four gaps reach back far enough.
    """
    def near(i: Column) -> Column:
        pieces = [F.right(F.get(gaps, i - 3), F.lit(CONTEXT_CHARS))]
        for back in (3, 2, 1):
            pieces += [F.get(hits, i - back), F.right(F.get(gaps, i - back + 1), F.lit(CONTEXT_CHARS))]
        return F.right(F.concat_ws("", *pieces), F.lit(CONTEXT_CHARS)).rlike(words)

    return F.transform(hits, lambda h, i: near(i))


def _list_heads(hits: Column, gaps: Column) -> Column:
    """array<bigint>: for each match, the number of the first match of its list."""
    def goes_on(gap: Column) -> Column:
        return (F.length(gap) <= CONTEXT_CHARS) & gap.rlike(LIST_GAP)

    return _running(F.transform(
        hits, lambda h, i: F.when(goes_on(F.get(gaps, i)), 0).otherwise(i).cast("long")), F.greatest)


def _spans(
    kind: Kind, order: int, hits: Column, sums: Column, near: Column, heads: Column, against: Column
) -> Column:
    """array<struct<start,rank,end,kind,score>> of the hits that pass the kind's check and score enough."""
    def span(i: Column) -> Column:
        hit, end = F.get(hits, i), F.get(sums, i)
        start = end - kind.passed(hit)
        score, valid = F.lit(kind.score), kind.valid(hit) if kind.valid else F.lit(True)
        if kind.part:
            end = start + F.length(kind.part(hit))
            valid = valid & end.isNotNull()
        if kind.context:
            named = F.get(near, i) | F.get(near, F.get(heads, i).cast("int"))
            score = score + F.when(named, CONTEXT_SCORE).otherwise(0.0) + F.when(F.get(against, i), AGAINST_SCORE).otherwise(0.0)
            # Used twice, or the optimizer would move the work of these arrays in here, once per match.
            valid = valid & (score >= MIN_SCORE)
        return F.struct(
            start.alias("start"), F.lit(order).alias("rank"), end.alias("end"),
            F.lit(kind.name).alias("kind"), score.alias("score"),
            valid.alias("valid"),
        )

    found = F.transform(F.sequence(F.lit(0), F.size(hits) - 1), span)
    found = F.filter(found, lambda s: s["valid"] & (s["score"] >= MIN_SCORE))
    return F.when(F.size(hits) > 0, found).otherwise(F.filter(F.array(span(F.lit(0))), lambda s: F.lit(False)))


def find_pii(docs: DataFrame, text: str = "text", plain: str = "pii_plain", spans: str = "pii_spans") -> DataFrame:
    """Add two columns of spans, array<struct<start,rank,end,kind,score,valid>> sorted by
    start, then kind: `plain` holds those of PLAIN_KINDS, `spans` also those found by
    mod 97 or context words, where they don't overlap a plain one. They replace columns of
    these names.
    """
    names, body = docs.columns, F.coalesce(F.col(number_of(docs, text)), F.lit(""))
    docs = numbered(docs)
    kept = docs.columns
    kinds = PLAIN_KINDS + CONTEXT_KINDS
    none = F.array().cast("array<string>")
    # One projection per step: each array is computed once and read by the next step.
    step = docs.select(*kept, *(
        F.when(body.rlike(k.needs), F.regexp_extract_all(body, F.lit(k.pattern), F.lit(1 if k.step else 0)))
        .otherwise(none).alias(f"_hits_{k.name}") for k in kinds))
    hits = {k.name: F.col(f"_hits_{k.name}") for k in kinds}
    step = step.select("*", *(
        F.when(F.size(hits[k.name]) > 0, F.split(body, k.pattern, -1)).otherwise(none).alias(f"_gaps_{k.name}")
        for k in kinds))
    gaps = {k.name: F.col(f"_gaps_{k.name}") for k in kinds}

    def reached(kind: Kind) -> Column:
        """Where the search goes on after each match: the sums of all gaps and matches up to it."""
        return _running(F.transform(
            hits[kind.name], lambda h, i: (kind.passed(h) + F.length(F.get(gaps[kind.name], i))).cast("long")))

    named = [k for k in kinds if k.context]
    step = step.select(
        "*", *(reached(k).alias(f"_ends_{k.name}") for k in kinds),
        *(_near_words(k.context, hits[k.name], gaps[k.name]).alias(f"_near_{k.name}") for k in named),
        *(_near_words(k.against, hits[k.name], gaps[k.name]).alias(f"_against_{k.name}") for k in named),
        *(_list_heads(hits[k.name], gaps[k.name]).alias(f"_heads_{k.name}") for k in named))
    step = step.select(*kept, *(
        _spans(k, i, hits[k.name], *(F.col(f"_{part}_{k.name}") for part in ("ends", "near", "heads", "against"))).alias(
            f"_spans_{k.name}") for i, k in enumerate(kinds)))
    step = step.select(
        *kept,
        F.array_sort(F.concat(*(F.col(f"_spans_{k.name}") for k in PLAIN_KINDS))).alias("_plain"),
        F.concat(*(F.col(f"_spans_{k.name}") for k in CONTEXT_KINDS)).alias("_more"),
    )
    clear = F.filter("_more", lambda m: ~F.exists(
        "_plain", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return step.select(
        *renamed(names, plain, spans), F.col("_plain").alias(plain), F.array_sort(F.concat("_plain", clear)).alias(spans))


def span_text(spans: str) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every span replaced by its kind in angle brackets, such as `<email>`.

    Overlapping spans are masked together under the kind of the first. Texts without
    personal data, null ones included, stay as they are. A filter on the masked text masks
    every text twice, so store the result before filtering it.
    """
    names, text = docs.columns, number_of(docs, text)
    found = find_pii(numbered(docs), text, "_pii_plain", "_pii_spans")
    start = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")

    def merge(merged: Column, s: Column) -> Column:
        last = F.element_at(merged, -1)
        span = F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"),
                          last["kind"].alias("kind"))
        return F.when((F.size(merged) > 0) & (F.get(merged, F.size(merged) - 1)["end"] > s["start"]),
                      F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(joined))
                      ).otherwise(F.concat(merged, F.array(span)))

    merged = found.withColumn("_cuts", F.when(F.size("_pii_spans") > 0, F.aggregate("_pii_spans", start, merge)))
    cuts = F.col("_cuts")

    def piece(cut: Column, i: Column) -> Column:
        begin = F.when(i > 0, F.get(cuts, i - 1)["end"]).otherwise(F.lit(0).cast("long"))
        return F.concat(F.substring(F.col(text), begin + 1, cut["start"] - begin), F.lit("<"), cut["kind"], F.lit(">"))

    tail = F.substring(F.col(text), F.element_at(cuts, -1)["end"] + 1, F.length(text))
    masked = F.when(cuts.isNotNull(), F.concat(F.array_join(F.transform(cuts, piece), ""), tail)).otherwise(F.col(text))
    return merged.withColumn(text, masked).select(*renamed(names))
