"""Email newsletter engagement: parsed counts, rates, benchmark deltas, trailing means,
overall and per-segment summaries and top/bottom campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_send_time
from ..functions.numeric import nan_to_null, round_even
from .ordering import global_row_index, trailing_means
from .validation import require_columns

REQUIRED = ["campaign_id", "campaign_name", "send_date", "recipients", "opens", "clicks"]
COUNTS = ["recipients", "opens", "clicks", "unsubscribes"]
# Email marketing benchmark rates the campaigns are compared with.
BENCHMARKS = {"open_rate": 0.215, "click_rate": 0.025, "unsubscribe_rate": 0.002, "click_to_open": 0.11}
ROLLING = ["open_rate", "click_rate", "unsubscribe_rate"]


def parse_count(c: Column) -> Column:
    """Thousands commas removed, then a number, else null."""
    return nan_to_null(F.regexp_replace(c, ",", "").try_cast("double"))


def mean4(c: Column) -> Column:
    """Mean of 4-dp values rounded half to even to 4 dp, computed exactly in decimals."""
    return F.bround(F.avg(c.cast("decimal(18,4)")), 4).cast("double")


def _rate(num: Column, den: Column) -> Column:
    return round_even(F.when(den != 0, num / den), 4)


def parse_campaigns(raw: DataFrame) -> DataFrame:
    """Counts as numbers (null unsubscribes are 0), send time parsed; undated rows dropped."""
    require_columns(raw, REQUIRED)
    df = raw if "unsubscribes" in raw.columns else raw.withColumn("unsubscribes", F.lit(None).cast("string"))
    if "audience" not in df.columns:
        df = df.withColumn("audience", F.lit(None).cast("string"))
    parsed = df.withColumns({c: parse_count(F.col(c)) for c in COUNTS})
    parsed = parsed.withColumn("unsubscribes", F.coalesce(F.col("unsubscribes"), F.lit(0.0)))
    parsed = parsed.withColumn("send_date", parse_send_time(F.col("send_date")))
    return parsed.filter(F.col("send_date").isNotNull())


def engagement_rates(df: DataFrame) -> DataFrame:
    """Four rates at 4 dp (null on a zero or null divisor) and their benchmark deltas."""
    r, o = F.col("recipients"), F.col("opens")
    out = df.withColumns({
        "open_rate": _rate(o, r),
        "click_rate": _rate(F.col("clicks"), r),
        "unsubscribe_rate": _rate(F.col("unsubscribes"), r),
        "click_to_open": _rate(F.col("clicks"), o),
    })
    return out.withColumns({f"{k}_vs_benchmark": round_even(F.col(k) - F.lit(v), 4) for k, v in BENCHMARKS.items()})


def campaign_engagement(raw: DataFrame, window: int = 4) -> DataFrame:
    """Per campaign: counts, rates, deltas and trailing means over the last ``window`` sends."""
    rated = engagement_rates(parse_campaigns(raw))
    indexed = global_row_index(rated, [F.col("send_date").asc(), F.col("campaign_id").asc()])
    rolled = trailing_means(indexed, ROLLING, window, mean4)
    cols = ["campaign_id", "campaign_name", "send_date", *COUNTS, "audience", "open_rate", "click_rate",
            "unsubscribe_rate", "click_to_open", *[f"{k}_vs_benchmark" for k in BENCHMARKS]]
    return rolled.select(*cols, *[F.col(f"{c}_mean").alias(f"{c}_rolling4") for c in ROLLING])


def overall_engagement(raw: DataFrame) -> DataFrame:
    """One row: count, date range, totals, ratio-of-sums rates and their deltas."""
    df = parse_campaigns(raw)
    g = df.agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.min("send_date").cast("date").alias("first_send"),
        F.max("send_date").cast("date").alias("last_send"),
        *[F.sum(c).alias(f"total_{c}") for c in COUNTS],
    )
    tr = F.col("total_recipients")

    def rate(c: str) -> Column:
        return F.when(tr != 0, F.col(c) / tr).otherwise(F.lit(0.0))

    g = g.withColumns({
        "open_rate": rate("total_opens"),
        "click_rate": rate("total_clicks"),
        "unsubscribe_rate": rate("total_unsubscribes"),
    })
    return g.withColumns({f"{k}_delta": F.col(k) - F.lit(BENCHMARKS[k]) for k in ROLLING})


def top_bottom_campaigns(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest and ``n`` lowest open rates; earlier send, then smaller id, win ties.

    Each side is an ordered limit, which Spark runs as a distributed top-k.
    """
    df = engagement_rates(parse_campaigns(raw)).filter(F.col("open_rate").isNotNull())
    cols = ["campaign_id", "campaign_name", F.col("send_date").cast("date").alias("send_date"), "recipients",
            "open_rate", "click_rate"]
    tie = [F.col("send_date").asc(), F.col("campaign_id").asc()]
    top = df.orderBy(F.col("open_rate").desc(), *tie).limit(n)
    bottom = df.orderBy(F.col("open_rate").asc(), *tie).limit(n)

    def ranked(side_df: DataFrame, side: str, desc: bool) -> DataFrame:
        key = F.col("open_rate").desc() if desc else F.col("open_rate").asc()
        w = Window.orderBy(key, *tie)
        return side_df.select(F.lit(side).alias("side"), F.row_number().over(w).alias("rank"), *cols)

    return ranked(top, "top", True).unionByName(ranked(bottom, "bottom", False))


def segment_engagement(raw: DataFrame, segment: str = "audience") -> DataFrame:
    """Per segment value: campaigns, summed counts and plain means of the row rates, 4 dp."""
    df = engagement_rates(parse_campaigns(raw))
    if segment not in df.columns:
        df = df.withColumn(segment, F.lit(None).cast("string"))
    return df.filter(F.col(segment).isNotNull()).groupBy(segment).agg(
        F.count("campaign_id").alias("campaigns"),
        *[round_even(F.sum(c), 4).alias(f"total_{c}") for c in COUNTS],
        *[mean4(F.col(c)).alias(f"avg_{c}") for c in ROLLING],
    )
