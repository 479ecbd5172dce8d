"""Normalisation of dates typed as text into ISO ``yyyy-MM-dd``.

Three rules, applied as one ``when`` chain (a rule's output never matches a later rule,
so the chain equals applying the rules one after another, and applying it twice equals
applying it once):

1. Any field: at most 9 characters with exactly two ``-``, shaped day-month-year with a
   one- or two-digit day, a three-letter English month name in any case and a two-digit
   year meaning 20yy (``05-JAN-25``, ``5-jan-25``).
2. Fields flagged as text dates: a ``/`` within the first four characters and at most 10
   characters, read as month/day/four-digit year (``1/5/2025``).
3. Fields flagged as text dates: as rule 2 but longer than 10 characters; the text before
   the first comma is read as in rule 2 (``1/5/2025, 3:04 PM``).

Anything that does not match its rule exactly, or names an impossible date such as
``2/30/2025`` or year 0000, is left as it is. Surrounding spaces are not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_DMY = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})\z"
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _iso(year: Column, month: Column, day: Column) -> Column:
    """Validated ``yyyy-MM-dd`` text for numeric parts, or null for an impossible date."""
    parsed = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")
    return F.date_format(parsed, "yyyy-MM-dd")


def dmy_shape(v: Column) -> Column:
    """Rule 1 applies: at most 9 characters and exactly two dashes."""
    return (F.length(v) <= 9) & (F.regexp_count(v, F.lit("-")) == 2)


def mdy_shape(v: Column) -> Column:
    """Rules 2 and 3 apply: a slash within the first four characters."""
    return F.instr(F.substring(v, 1, 4), "/") > 0


def parse_dmy(v: Column) -> Column:
    """``d-MON-yy`` to ISO text, or null."""
    months = F.array(*[F.lit(m) for m in MONTHS])
    month = F.array_position(months, F.upper(F.regexp_extract(v, _DMY, 2)))
    ok = v.rlike(_DMY) & (month > 0)
    iso = _iso(
        F.concat(F.lit("20"), F.regexp_extract(v, _DMY, 3)),
        month.cast("string"),
        F.regexp_extract(v, _DMY, 1),
    )
    return F.when(ok, iso)


def parse_mdy(v: Column) -> Column:
    """``M/d/yyyy`` to ISO text, or null."""
    year = F.regexp_extract(v, _MDY, 3)
    iso = _iso(year, F.regexp_extract(v, _MDY, 1), F.regexp_extract(v, _MDY, 2))
    return F.when(v.rlike(_MDY) & (year != "0000"), iso)


def mdy_part(v: Column) -> Column:
    """The text rules 2 and 3 read: the whole value up to 10 characters, else the text
    before the first comma (null when there is no comma)."""
    return F.when(F.length(v) <= 10, v).when(
        F.instr(v, ",") > 0, F.substring_index(v, ",", 1)
    )


def normalised_date(v: Column, text_date: Column) -> Column:
    """The rewritten value: ISO text where a rule reads the value, else ``v`` unchanged."""
    rule1 = F.when(dmy_shape(v), parse_dmy(v))
    rule23 = F.when((text_date == F.lit("Y")) & mdy_shape(v), parse_mdy(mdy_part(v)))
    return F.coalesce(rule1, rule23, v)


def readable_date(v: Column) -> Column:
    """True when ``normalised_date`` would rewrite ``v`` for a field flagged as a text date."""
    rule1 = dmy_shape(v) & parse_dmy(v).isNotNull()
    rule23 = mdy_shape(v) & parse_mdy(mdy_part(v)).isNotNull()
    return F.coalesce(rule1 | rule23, F.lit(False))


def date_shape(v: Column) -> Column:
    """Coarse text shape of a value: absent, dmy, mdy, mdy_time or other."""
    return (
        F.when(v.isNull() | (v == ""), "absent")
        .when(dmy_shape(v), "dmy")
        .when(mdy_shape(v) & (F.length(v) <= 10), "mdy")
        .when(mdy_shape(v), "mdy_time")
        .otherwise("other")
    )
