import math

import duckdb
import numpy as np
import pytest

from civicspark.functions import stats

COLS = ["pct_black_non_hisp", "pct_hispanic", "pct_college_plus", "median_household_income", "pct_under_30",
        "pct_over_65"]


def design(base):
    rows = duckdb.sql(f"""
        SELECT turnout_rate, {', '.join(COLS)}, election_year FROM '{base}/precinct_stats.parquet'
        WHERE turnout_rate BETWEEN 0 AND 1 AND precinct_id IS NOT NULL AND election_year IS NOT NULL
          AND {' AND '.join(f'{c} IS NOT NULL AND NOT isnan({c})' for c in COLS + ['turnout_rate'])}""").fetchall()
    a = np.array([[float(v) for v in r] for r in rows])
    y = a[:, 0]
    x = a[:, 1:7].copy()
    x[:, 3] /= 10000.0
    ratio = x[:, 5] / (x[:, 4] + 0.001)
    years = sorted(set(a[:, 7]))
    dummies = np.column_stack([(a[:, 7] == yv).astype(float) for yv in years[1:]])
    return y, x, ratio, dummies


@pytest.fixture(scope="module")
def data(sf01):
    return design(sf01)


def test_distribution_functions():
    assert stats.t_quantile(0.975, 10) == pytest.approx(2.228138851986, abs=1e-9)
    assert stats.t_two_sided_p(2.228138851986, 10) == pytest.approx(0.05, abs=1e-9)
    assert stats.normal_quantile(0.975) == pytest.approx(1.959963984540054, abs=1e-9)
