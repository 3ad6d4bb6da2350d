"""Date facets and sort dates derived from free-text date values.

All work is per record with array functions; no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import first_item, null_if_empty
from shelfmark.functions.text import utrim

_YEAR = r"(?<!\d)\d{4}(?!\d)"


def decade_facets(text: Column, as_of_year: int) -> Column:
    """Decade labels ('1920s', ...) spanning the four-digit years found in ``text``.

    Years from 1000 to ``as_of_year`` count; without any, ``['unknown']``.
    """
    years = F.filter(
        F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_YEAR), 0), lambda y: y.try_cast("int")),
        lambda y: (y >= 1000) & (y <= as_of_year),
    )
    lo = F.floor(F.array_min(years) / 10) * 10
    hi = F.floor(F.array_max(years) / 10) * 10
    decades = F.transform(F.sequence(lo.cast("int"), hi.cast("int"), F.lit(10)), lambda d: F.concat(d.cast("string"), F.lit("s")))
    return F.when(F.size(years) > 0, decades).otherwise(F.array(F.lit("unknown")))


def add_decade_facets(df: DataFrame, field: str = "date", as_of_year: int = 2026) -> DataFrame:
    """facet_decade from the first date value's text."""
    return df.withColumn("facet_decade", decade_facets(first_item(field), as_of_year))


_BOUND = r"\d{4}(?:-\d{1,2}-\d{1,2})?"
_RANGE = rf"^({_BOUND})-({_BOUND})$"


def bound_date(text: Column) -> Column:
    """A YYYY (1 January) or YYYY-M(M)-D(D) bound as a real date; anything else null."""
    year_only = text.rlike(r"^\d{4}$")
    full = text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$")
    parsed = F.when(year_only, F.try_to_date(F.concat(text, F.lit("-1-1")), "yyyy-M-d")).when(
        full, F.try_to_date(text, "yyyy-M-d")
    )
    return F.when(F.year(parsed) >= 1, parsed)


def sort_dates(values: Column) -> tuple[Column, Column]:
    """(start, end) sort dates: earliest counted begin and earliest counted end.

    A value 'A-B' of two bounds is a range; any other value is its own begin
    and end.  A missing side takes the other's value.
    """
    ranges = F.transform(
        F.filter(values, lambda x: x.isNotNull()),
        lambda x: F.struct(
            F.when(x.rlike(_RANGE), F.regexp_extract(x, _RANGE, 1)).otherwise(x).alias("b"),
            F.when(x.rlike(_RANGE), F.regexp_extract(x, _RANGE, 2)).otherwise(x).alias("e"),
        ),
    )
    begins = F.filter(F.transform(ranges, lambda r: bound_date(r["b"])), lambda d: d.isNotNull())
    ends = F.filter(F.transform(ranges, lambda r: bound_date(r["e"])), lambda d: d.isNotNull())
    start, end = F.array_min(begins), F.array_min(ends)
    return F.coalesce(start, end), F.coalesce(end, start)


def sort_dates_of_ranges(ranges: Column) -> tuple[Column, Column]:
    """(start, end) sort dates of parsed ranges: earliest begin and earliest end, a missing side taking the other's.

    A year or month counts as its first day.
    """
    def days(side: str) -> Column:
        # '1890' and '1890-07' lack the last six and three characters of a whole date.
        found = F.transform(ranges, lambda r: F.try_to_date(F.concat(r[side], F.substring(F.lit("-01-01"), F.length(r[side]) - 3, 6)), "yyyy-MM-dd"))
        return F.array_min(found)

    start, end = days("begin"), days("end")
    return F.coalesce(start, end), F.coalesce(end, start)


def add_sort_dates(df: DataFrame, field: str = "date") -> DataFrame:
    """sort_date_start and sort_date_end from a record's date values."""
    start, end = sort_dates(F.col(field))
    return df.withColumns({"sort_date_start": start, "sort_date_end": end})


# Month names and common abbreviations, English.
MONTHS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6, "july": 7,
    "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7, "aug": 8, "sep": 9, "sept": 9,
    "oct": 10, "nov": 11, "dec": 12,
}
_MONTH_WORD = "(" + "|".join(sorted(MONTHS, key=len, reverse=True)) + r")\.?"

RANGE_TYPE = "struct<begin:string,end:string,display:string>"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark expression trees copy a sub-expression at every use; binding it
    through a one-element ``transform`` keeps large parsers small.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _month_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in MONTHS.items() for x in kv])


def _ymd(y: Column, m: Column | None = None, d: Column | None = None) -> Column:
    """Bound text of year, year-month or full-date precision; null when impossible."""
    yi = y.try_cast("int")
    ys = F.lpad(yi.cast("string"), 4, "0")
    if m is None:
        return F.when((yi >= 1) & (yi <= 9999), ys)
    mi = m.try_cast("int")
    ym = F.concat(ys, F.lit("-"), F.lpad(mi.cast("string"), 2, "0"))
    if d is None:
        return F.when((yi >= 1) & (mi >= 1) & (mi <= 12), ym)
    full = F.concat(ym, F.lit("-"), F.lpad(d.try_cast("int").cast("string"), 2, "0"))
    return F.when((yi >= 1) & F.try_to_date(full, "yyyy-MM-dd").isNotNull(), full)


def _rx(s: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(s, pattern, group)


def _single_body(s: Column) -> Column:
    """One date as struct(b, e): ISO, month names, numeric forms, decades, a lone year."""
    iso3 = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})$"
    iso2 = r"^(\d{4})-(\d{1,2})$"
    us = r"^(\d{1,2})[-/](\d{1,2})[-/](\d{4})$"
    compact = r"^(\d{4})(\d{2})(\d{2})$"
    month_year_num = r"^(\d{1,2})/(\d{4})$"
    mdy = rf"(?i)^{_MONTH_WORD}\s+(\d{{1,2}})(?:st|nd|rd|th)?,?\s+(\d{{4}})$"
    dmy = rf"(?i)^(\d{{1,2}})(?:st|nd|rd|th)?\s+{_MONTH_WORD},?\s+(\d{{4}})$"
    my = rf"(?i)^{_MONTH_WORD},?\s+(\d{{4}})$"
    decade = r"^(\d{3})0s$"
    year = r"^(\d{4})$"
    lone_year = r"(?<!\d)(\d{4})(?!\d)"
    months = _month_map()

    def month(g: Column) -> Column:
        return F.try_element_at(months, F.lower(g))

    one = (
        F.when(s.rlike(year), _ymd(_rx(s, year, 1)))
        .when(s.rlike(iso3), _ymd(_rx(s, iso3, 1), _rx(s, iso3, 2), _rx(s, iso3, 3)))
        .when(s.rlike(iso2), _ymd(_rx(s, iso2, 1), _rx(s, iso2, 2)))
        .when(s.rlike(us), _ymd(_rx(s, us, 3), _rx(s, us, 1), _rx(s, us, 2)))
        .when(s.rlike(compact), _ymd(_rx(s, compact, 1), _rx(s, compact, 2), _rx(s, compact, 3)))
        .when(s.rlike(month_year_num), _ymd(_rx(s, month_year_num, 2), _rx(s, month_year_num, 1)))
        .when(s.rlike(mdy), _ymd(_rx(s, mdy, 3), month(_rx(s, mdy, 1)), _rx(s, mdy, 2)))
        .when(s.rlike(dmy), _ymd(_rx(s, dmy, 3), month(_rx(s, dmy, 2)), _rx(s, dmy, 1)))
        .when(s.rlike(my), _ymd(_rx(s, my, 2), month(_rx(s, my, 1))))
        .when(F.size(F.regexp_extract_all(s, F.lit(lone_year), 1)) == 1, _ymd(_rx(s, lone_year, 1)))
    )
    dec_start = _rx(s, decade, 1)
    return F.when(
        s.rlike(decade),
        F.struct(_ymd(F.concat(dec_start, F.lit("0"))).alias("b"), _ymd(F.concat(dec_start, F.lit("9"))).alias("e")),
    ).otherwise(let(one, lambda d: F.struct(d.alias("b"), d.alias("e"))))


def clean_date_text(s: Column) -> Column:
    """Remove brackets, '?', '(', ')', '~' and circa words; 'to', ' - ', ' / ' become '-'."""
    t = F.regexp_replace(s, r"[\[\]?()~]", "")
    t = F.regexp_replace(t, r"(?i)\b(?:circa|ca\.?|c\.)\s*", "")
    t = F.regexp_replace(t, r"-00-00$|-00$", "")
    t = F.regexp_replace(t, r"(?i)\s+to\s+|\s+-\s+|\s+/\s+", "-")
    return F.regexp_replace(F.trim(t), r"\s{2,}", " ")


_SEPARATORS = ["-", "/", ".."]


def _joined_halves(parts: Column, sep: str) -> Column:
    half = (F.size(parts) / 2).cast("int")
    return F.struct(
        F.array_join(F.slice(parts, F.lit(1), half), sep).alias("first"),
        F.array_join(F.slice(parts, half + 1, half), sep).alias("second"),
    )


def _split_forms(parts: Column, sep: str, ra: Column, rb: Column, first_empty: Column,
                 second_empty: Column, slash_start: Column) -> Column:
    """The range written with separator ``sep`` (parts already split), or null."""
    a, b = F.get(parts, 0), F.get(parts, 1)
    two = F.size(parts) == 2
    y4 = r"^\d{4}$"
    none = F.lit(None).cast("string")
    out = F.when(two & a.rlike(y4) & (b == ""), F.struct(_ymd(a).alias("b"), none.alias("e"))).when(
        two & (a == "") & b.rlike(y4), F.struct(none.alias("b"), _ymd(b).alias("e"))
    )
    if sep == "-":
        start_yy = F.substring(a, 3, 2).cast("int")
        short_end = F.concat(F.substring(a, 1, 2), F.lpad(b, 2, "0"))
        out = (
            out.when(two & a.rlike(r"^\d{3}$") & (b == ""),
                     F.struct(_ymd(F.concat(a, F.lit("0"))).alias("b"), _ymd(F.concat(a, F.lit("9"))).alias("e")))
            .when(two & a.rlike(y4) & b.rlike(r"^\d{1,2}$") & (b.cast("int") > start_yy),
                  F.struct(_ymd(a).alias("b"), _ymd(short_end).alias("e")))
            .when(two & a.rlike(y4) & b.rlike(r"^\d{1,2}$"), F.struct(_ymd(a, b).alias("b"), _ymd(a, b).alias("e")))
        )
    if sep == "/":
        out = (
            out.when(two & a.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$") & b.rlike(r"^\d{1,2}$"),
                     F.struct(slash_start.alias("b"),
                              _ymd(F.split_part(a, F.lit("-"), F.lit(1)), F.split_part(a, F.lit("-"), F.lit(2)), b).alias("e")))
            .when(two & a.rlike(r"^\d{1,2}$") & b.rlike(y4), F.struct(_ymd(b, a).alias("b"), _ymd(b, a).alias("e")))
        )
    halves_ok = (ra["b"].isNotNull() | first_empty) & (rb["e"].isNotNull() | second_empty)
    return out.when(halves_ok, F.struct(ra["b"].alias("b"), rb["e"].alias("e")))


def _range_of(t: Column) -> Column:
    """struct(b, e) for cleaned date text ``t``.

    Every candidate piece (the whole text, the two sides of 'between', the
    halves of each separator split) is parsed by one shared single-date
    expression; the forms below only pick from those results.
    """
    splits = F.array(*[F.split(t, re.escape(sep), -1) for sep in _SEPARATORS])
    return let(splits, lambda sp: _range_from_splits(t, sp))


def _range_from_splits(t: Column, sp: Column) -> Column:
    between = r"(?i)^between\s+(.+?)\s+and\s+(.+)$"
    halves = F.array(*[_joined_halves(F.get(sp, i), sep) for i, sep in enumerate(_SEPARATORS)])
    candidates = F.array(
        t, _rx(t, between, 1), _rx(t, between, 2), F.get(F.get(sp, 1), 0),
        *[h for i in range(len(_SEPARATORS)) for h in (F.get(halves, i)["first"], F.get(halves, i)["second"])],
    )
    return let(
        F.struct(F.transform(candidates, _single_body).alias("p"), halves.alias("h")),
        lambda c: _choose_range(t, sp, c["p"], c["h"]),
    )


def _choose_range(t: Column, sp: Column, parsed: Column, halves: Column) -> Column:
    years = r"^(\d{4})\s*[-/]\s*(\d{4})$"
    between = r"(?i)^between\s+(.+?)\s+and\s+(.+)$"
    y1, y2 = _rx(t, years, 1), _rx(t, years, 2)
    single, b1, b2, slash_start = (F.get(parsed, i) for i in range(4))
    forms = []
    for i, sep in enumerate(_SEPARATORS):
        parts = F.get(sp, i)
        h = F.get(halves, i)
        forms.append((
            F.size(parts) % 2 == 0,
            _split_forms(parts, sep, F.get(parsed, 4 + 2 * i), F.get(parsed, 5 + 2 * i),
                         h["first"] == "", h["second"] == "", slash_start["b"]),
        ))
    split = (
        F.when(forms[0][0] & ~t.rlike(r"T\d{2}:"), forms[0][1])
        .when(forms[1][0], forms[1][1])
        .when(forms[2][0], forms[2][1])
    )
    return let(split, lambda s: (
        F.when(t.rlike(years), F.struct(_ymd(F.least(y1, y2)).alias("b"), _ymd(F.greatest(y1, y2)).alias("e")))
        .when(t.rlike(between), F.struct(F.least(b1["b"], b2["b"]).alias("b"), F.greatest(b1["e"], b2["e"]).alias("e")))
        .when(t.rlike(r"^\d{3}0s$"), single)
        .when(s.isNotNull(), s)
        .otherwise(single)
    ))


def parse_date_text(value: Column) -> Column:
    """Free-text date to struct(begin, end, display) of variable precision.

    Forms, first match wins: two years 'YYYY-YYYY' or 'YYYY/YYYY' (sorted);
    'between A and B' (sorted); a decade like '1920s'; ranges on '-', '/' or
    '..' (day ranges, decades like '195-', short end years, 'M/YYYY', open
    ranges, or two dates); then one date (ISO, month names, numeric,
    YYYYMMDD).  Bounds keep their precision (YYYY, YYYY-MM or YYYY-MM-DD);
    impossible dates give null bounds and the display text stays.
    """
    return let(value, lambda v: let(
        _range_of_clean(v), lambda r: F.struct(r["b"].alias("begin"), r["e"].alias("end"), utrim(v).alias("display"))
    ))


def _range_of_clean(v: Column) -> Column:
    return let(clean_date_text(v), _range_of)


def ranges_of(values: Column) -> Column:
    """A list of free-text dates as ranges sorted by begin (nulls last), null if there are none.

    Values are de-duplicated; two or more ascending all-digit values become
    one range; otherwise each value is split on ';'.
    """
    return let(F.array_distinct(F.filter(values, lambda x: x.isNotNull() & (utrim(x) != ""))), _ranges_of_distinct)


def _ranges_of_distinct(vals: Column) -> Column:
    digits = F.forall(vals, lambda x: utrim(x).rlike(r"^\d+$"))
    ascending = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(vals) - 1, F.lit(1))),
        lambda i: (F.size(vals) < 2) | (F.get(vals, i - 1).try_cast("long") < F.get(vals, i).try_cast("long")),
    )
    year_list = (F.size(vals) >= 2) & digits & ascending
    pieces = F.filter(
        F.flatten(F.transform(vals, lambda x: F.split(x, ";"))), lambda x: utrim(x) != ""
    )
    listed = F.array(
        F.struct(
            _ymd(utrim(F.get(vals, 0))).alias("begin"),
            _ymd(utrim(F.element_at(vals, -1))).alias("end"),
            F.array_join(vals, "; ").alias("display"),
        )
    )
    parsed = F.transform(pieces, lambda x: parse_date_text(x))
    ranges = F.when(year_list, listed).otherwise(parsed)
    ordered = F.array_sort(
        ranges,
        lambda a, b: F.when(a["begin"].isNull() & b["begin"].isNull(), F.lit(0))
        .when(a["begin"].isNull(), F.lit(1))
        .when(b["begin"].isNull(), F.lit(-1))
        .when(a["begin"] < b["begin"], F.lit(-1))
        .when(a["begin"] > b["begin"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    return null_if_empty(ordered)


def normalize_dates(df: DataFrame, field: str = "date", target: str | None = None, earliest: bool = False) -> DataFrame:
    """Parse a record's free-text dates into ranges, as ``ranges_of`` does.

    With ``earliest`` only the first range is kept.
    """
    ranges = ranges_of(F.col(field))
    return df.withColumn(target or field, F.slice(ranges, 1, 1) if earliest else ranges)
