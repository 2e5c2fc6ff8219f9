import pytest
from civicspark.plans import bi
from oracle import assert_matches

CASES = [
    (bi.bi_iso_dates, bi.BI_ISO_DATES_SQL),
    (bi.bi_split_fips, bi.BI_SPLIT_FIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd, job, sql):
    assert assert_matches(job(spark, sf01), sql, sf01) > 0
    assert_matches(job(spark, odd), sql, odd)
