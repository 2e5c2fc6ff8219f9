"""Schema checks and row filters shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Raise ``ValueError`` naming every required column that ``df`` lacks."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def select_required(df: DataFrame, cols: list[str]) -> DataFrame:
    """Check for the columns, then project to exactly them."""
    require_columns(df, cols)
    return df.select(*cols)


def filter_universe(
    df: DataFrame,
    statuses: list[str] | None = None,
    years: Iterable[int] | None = None,
    types: list[str] | None = None,
    parties: list[str] | None = None,
    districts: list[int] | None = None,
    since: str | None = None,
    status_col: str = "registration_status",
    year_col: str = "election_year",
    type_col: str = "election_type",
    party_col: str = "party",
    district_col: str = "district_id",
    date_col: str = "registration_date",
) -> DataFrame:
    """Equality, IN-list and date-floor filters; each is skipped when its argument is None."""
    conds: list[Column] = []
    if statuses is not None:
        conds.append(F.col(status_col).isin(list(statuses)))
    if years is not None:
        conds.append(F.col(year_col).isin(list(years)))
    if types is not None:
        conds.append(F.col(type_col).isin(list(types)))
    if parties is not None:
        conds.append(F.col(party_col).isin(list(parties)))
    if districts is not None:
        conds.append(F.col(district_col).isin(list(districts)))
    if since is not None:
        conds.append(F.col(date_col) >= F.lit(since).cast("date"))
    for c in conds:
        df = df.filter(c)
    return df


def drop_invalid(df: DataFrame, required: list[str], ranges: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in ``required`` or a value outside an inclusive range."""
    types = dict(df.dtypes)
    for c in required:
        cond = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
        df = df.filter(cond)
    for c, (lo, hi) in (ranges or {}).items():
        df = df.filter(F.col(c).between(lo, hi))
    return df


def order_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Final multi-key order with nulls last; a key written ``-name`` sorts descending."""
    cols = [F.col(k[1:]).desc_nulls_last() if k.startswith("-") else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*cols)
