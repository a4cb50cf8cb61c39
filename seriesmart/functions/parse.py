"""Column expressions that turn the raw strings sent by remote services into typed values.

Every function here returns a Column built only from Spark's built-in expressions,
so parsing stays inside whole-stage code generation with no Python on the executors.
Junk never raises, even with ANSI mode on: it becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day/month/four-digit-year date; day and month may have one or two digits.
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A plain decimal: optional sign, digits, optional '.' followed by digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A JSON number token as a string (what from_json keeps for a numeric field read as text).
JSON_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A period key: four-digit year followed by a month 01 to 12.
PERIOD_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])$"
# The Unicode White_Space characters, in code point order: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space (U+2000..U+200A), line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (all Unicode white space, not only ' ').

    A character-set trim, about twice as cheap as a regular expression.
    """
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def parse_dmy(c: str | Column) -> Column:
    """Day-first date `d/M/yyyy` (padded or not) to DATE; ISO, impossible or empty gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def plain_decimal(c: str | Column) -> Column:
    """String to DOUBLE when, after trimming, it is a plain decimal; else NULL.

    Rejects 'n/a', '-', 'NaN', 'Infinity', comma decimals and exponents, so a junk
    token can never poison an average the way a lenient cast would.
    """
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s.try_cast("double"))


def json_number(c: str | Column) -> Column:
    """A JSON numeric token kept as text (or a quoted plain number) to DOUBLE; else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(JSON_NUMBER_PATTERN), s.try_cast("double"))


def whole_number(c: str | Column) -> Column:
    """String to BIGINT when it is a number with a whole value ('2020', '2020.0'); else NULL."""
    d = plain_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def period_month(c: str | Column) -> Column:
    """Period key `YYYYMM` to the first day of that month; '2020' or '202013' give NULL."""
    c = col_of(c)
    return F.when(c.rlike(PERIOD_PATTERN), F.try_to_date(F.concat(c, F.lit("01")), "yyyyMMdd"))


def month_floor(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(col_of(c).cast("date"), "month")


def month_key(c: str | Column) -> Column:
    """Month as a `yyyy-MM` string."""
    return F.date_format(col_of(c), "yyyy-MM")


def month_from_key(c: str | Column) -> Column:
    """`yyyy-MM` string back to the first day of the month."""
    return F.try_to_date(F.concat(col_of(c), F.lit("-01")), "yyyy-MM-dd")


# Unicode full case folding, character by character: those that fold to one character, and
# those that fold to several.
_FOLDED = {c: c.casefold() for c in map(chr, range(0x110000)) if c.casefold() != c}
_FOLD_ONE = {c: f for c, f in _FOLDED.items() if len(f) == 1}
_FOLD_MANY = {c: f for c, f in _FOLDED.items() if len(f) > 1}


def normalized_code(c: str | Column) -> Column:
    """Series code compared without any white space and without case, by Unicode case folding:
    'Straße' matches 'STRASSE'."""
    plain = F.translate(F.translate(col_of(c), WHITE_SPACE, ""), "".join(_FOLD_ONE), "".join(_FOLD_ONE.values()))
    folded = plain
    for char, text in _FOLD_MANY.items():
        folded = F.replace(folded, F.lit(char), F.lit(text))
    return F.when(plain.rlike(f"[{''.join(_FOLD_MANY)}]"), folded).otherwise(plain)


def year_start(year: str | Column | int) -> Column:
    y = F.lit(year) if isinstance(year, int) else col_of(year)
    return F.make_date(y, F.lit(1), F.lit(1))


def year_end(year: str | Column | int) -> Column:
    y = F.lit(year) if isinstance(year, int) else col_of(year)
    return F.make_date(y, F.lit(12), F.lit(31))
