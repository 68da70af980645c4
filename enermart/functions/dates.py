"""Business-day arithmetic and date labels as Spark Column expressions.

A business day (BD) is Monday to Friday; there is no holiday calendar.  All
functions are built from JVM expressions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter forms, in calendar order.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(d) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(d))


def is_business_day(d) -> Column:
    return weekday(d) < 5


def bd_offset(d, n) -> Column:
    """Move ``n`` business days from ``d`` (n may be negative or a column).

    A weekend day first rolls back to Friday, so Saturday - 1 BD is Thursday
    and Saturday + 1 BD is Monday.  With ``w`` the weekday and
    ``k = least(w, 4) + n`` the shift in days is ``7*floor(k/5) + pmod(k, 5) - w``.
    """
    d = _col(d)
    n = n if isinstance(n, Column) else F.lit(int(n))
    w = weekday(d)
    k = F.least(w, F.lit(4)) + n
    days = F.floor(k / 5).cast("int") * 7 + F.pmod(k, F.lit(5)) - w
    return F.date_add(d, days.cast("int"))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def month_index(abbrev) -> Column:
    """1-12 for a three-letter month name (any case; ``JLY`` means July), else NULL."""
    a = F.upper(F.trim(_col(abbrev)))
    a = F.when(a == "JLY", F.lit("JUL")).otherwise(a)
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), a).cast("int")
    return F.when(pos > 0, pos)


def safe_make_date(year, month, day) -> Column:
    """``make_date`` that gives NULL instead of failing on impossible or missing parts.

    Each part is referenced once, so nesting this in larger expressions keeps
    generated code small.
    """
    text = F.concat(_col(year).cast("int").cast("string"), F.lit("-"), _col(month).cast("int").cast("string"),
                    F.lit("-"), _col(day).cast("int").cast("string"))
    return F.try_to_date(text, "y-M-d")


def nearest_year_date(month, day, anchor) -> Column:
    """The date with this month and day, in the year before, of or after ``anchor``'s, nearest to ``anchor``."""
    a = _col(anchor)
    y = F.year(a)
    options = F.array(*[safe_make_date(y + k, month, day) for k in (-1, 0, 1)])
    ranked = F.array_sort(F.transform(F.filter(options, lambda d: d.isNotNull()),
                                      lambda d: F.struct(F.abs(F.datediff(d, a)).alias("dist"), d.alias("d"))))
    return F.get(ranked, 0)["d"]


def contract_month(label) -> Column:
    """First day of a contract month written ``FEB 19``, ``JLY 19``, ``Feb19`` or ``Feb-01-19``.

    Two-digit years are read as 20yy.
    """
    s = F.trim(_col(label))
    letters = F.regexp_extract(s, r"^([A-Za-z]{3})", 1)
    yy = F.regexp_extract(s, r"(\d{2})$", 1)
    year = F.when(yy != "", F.lit(2000) + yy.cast("int"))
    return safe_make_date(year, month_index(letters), F.lit(1))


def day_month_year(text) -> Column:
    """Date from text holding ``<d> <Mon> <yyyy>`` such as ``Tuesday, 08 Jan 2019 06:15 PM``."""
    s = _col(text)
    pattern = r"(\d{1,2})\s+([A-Za-z]{3})[A-Za-z]*\.?,?\s+(\d{4})"
    day = F.regexp_extract(s, pattern, 1)
    mon = F.regexp_extract(s, pattern, 2)
    year = F.regexp_extract(s, pattern, 3)
    return F.when(day != "", safe_make_date(year, month_index(mon), day))


def month_folder(d) -> Column:
    """``<yyyy>/<Month yyyy>`` with the English month name."""
    d = _col(d)
    name = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d))
    return F.concat(F.year(d).cast("string"), F.lit("/"), name, F.lit(" "), F.year(d).cast("string"))


def short_label(d) -> Column:
    """``M-d-yy`` without leading zeros, as used in calendar file names."""
    d = _col(d)
    return F.concat_ws("-", F.month(d).cast("string"), F.dayofmonth(d).cast("string"),
                       F.lpad((F.year(d) % 100).cast("string"), 2, "0"))
