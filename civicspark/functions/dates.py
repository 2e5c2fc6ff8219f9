"""Date parsing by an ordered list of formats: the first format that yields a real date wins.

Each format is guarded by a regular expression, so a pattern never accepts a field width the
format does not allow (a two-digit year under a four-digit pattern, for example), and
impossible dates such as 2019-02-30 give null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (name, guard pattern, Spark parse pattern) for the date formats of voter exports.
DATE_FORMATS = {
    "yyyy-MM-dd": (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    "M/d/yyyy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    "M-d-yyyy": (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
    "yyyyMMdd": (r"^[0-9]{8}$", "yyyyMMdd"),
    "M/d/yy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$", "M/d/yy"),
}

# The cleaning order: ISO, US slashes, US dashes, compact.
VOTER_DATE_FORMATS = ["yyyy-MM-dd", "M/d/yyyy", "M-d-yyyy", "yyyyMMdd"]
# The BI export also accepts two-digit years.
BI_DATE_FORMATS = VOTER_DATE_FORMATS + ["M/d/yy"]

# (guard pattern, Spark parse pattern) for email send times.
SEND_TIME_FORMATS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$", "yyyy-M-d H:mm:ss"),
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy"),
]


def _one(c: Column, name: str) -> Column:
    guard, pattern = DATE_FORMATS[name]
    d = F.try_to_date(c, pattern)
    if name == "M/d/yy":
        # two-digit years 69-99 are 19xx, 00-68 are 20xx
        d = F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)
    return F.when(c.rlike(guard), d)


def parse_date(c: Column, formats: list[str] | None = None) -> Column:
    """First of ``formats`` that parses ``c`` to a real date, else null."""
    return F.coalesce(*[_one(c, f) for f in (formats or VOTER_DATE_FORMATS)])


def parse_send_time(c: Column) -> Column:
    """Email send time as timestamp_ntz from the formats of newsletter exports, else null."""
    parsed = [
        F.when(c.rlike(g), F.try_to_timestamp(c, F.lit(p)).cast("timestamp_ntz")) for g, p in SEND_TIME_FORMATS
    ]
    return F.coalesce(*parsed)


def iso_text(d: Column) -> Column:
    """A date written as yyyy-MM-dd text."""
    return F.date_format(d, "yyyy-MM-dd")
