import re

import pytest
from pyspark.sql import functions as F

from civicspark.functions.similarity import trigram_similarity, trigrams
from civicspark.plans import linkage

REVIEW = {("EXACT_LAST_DOB", 1, 2), ("TRANSPOSED_DOB", 3, 4)}


def _people(keys):
    return [r.asDict() for r in keys.collect()]


def _plain_pairs(people, date):
    """Every pair of people with equal last names and agreeing dates, compared one by one."""
    return {(a["voter_id"], b["voter_id"]) for a in people for b in people
            if a["voter_id"] < b["voter_id"] and a["last_name_clean"] == b["last_name_clean"] and a["date_of_birth"] is not None
            and a["date_of_birth"] == b[date] and None not in (a["county_fips"], b["county_fips"]) and a["county_fips"] != b["county_fips"]}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pairs_equal_a_plain_search(spark, request, folder):
    base = request.getfixturevalue(folder)
    people = _people(linkage.match_keys(spark, base))
    by_name = {}
    for p in people:
        by_name.setdefault(p["last_name_clean"], []).append(p)

    def plain(date):
        return set().union(*(_plain_pairs(own, date) for own in by_name.values()))

    def found(job):
        return sorted((r.voter_id_a, r.voter_id_b) for r in job(spark, base).collect())

    assert found(linkage.exact_pairs) == sorted(plain("date_of_birth"))
    assert found(linkage.transposed_pairs) == sorted(plain("dob_transposed"))
    assert set(found(linkage.duplicate_registrations)) == plain("date_of_birth") | plain("dob_transposed")
    assert set(found(linkage.fuzzy_pairs)) <= plain("date_of_birth")


def test_review_list_worked_by_hand(spark, tmp_path):
    # made-up voters: 1 and 2 agree, 3 and 4 agree with day and month swapped, 5 is cancelled, 6 shares 1's county
    rows = [(1, " Lee", "Ann", "01001", "1980-05-20", "2015-01-01", "ACTIVE"), (2, "LEE ", "Anne", "02001", "1980-05-20", "2018-01-01", "INACTIVE"),
            (3, "Roy", "Bo", "01001", "1990-03-04", "2012-01-01", "ACTIVE"), (4, "Roy", "Bo", "03001", "1990-04-03", "2019-01-01", "ACTIVE"),
            (5, "Lee", "Ann", "03001", "1980-05-20", "2018-01-01", "CANCELLED"), (6, "Lee", "Ann", "01001", "1980-05-21", "2018-01-01", "ACTIVE")]
    names = ["voter_id", "last_name", "first_name", "county_fips", "date_of_birth", "registration_date", "registration_status"]
    voters = spark.createDataFrame(rows, names).withColumns({c: F.col(c).cast("date") for c in ("date_of_birth", "registration_date")})
    voters.write.parquet(str(tmp_path / "voters.parquet"))
    got = linkage.duplicate_registrations(spark, str(tmp_path)).collect()
    assert {(r.match_type, r.voter_id_a, r.voter_id_b) for r in got} == REVIEW
    assert {r.voter_id_a: r.suggest_suppress_voter_id for r in got} == {1: 2, 3: 3}
    fuzzy = linkage.fuzzy_pairs(spark, str(tmp_path)).collect()
    assert [(r.voter_id_a, r.voter_id_b, r.similarity) for r in fuzzy] == [] or fuzzy[0].voter_id_a == 1
    counties = linkage.duplicate_pairs_by_county(spark, str(tmp_path)).collect()
    assert sum(r.asDict()["pairs"] for r in counties) == 2


@pytest.mark.parametrize("a,b,expected", [
    ("MICHELLE", "MICHELE", 0.7), ("ANN", "ANNA", 0.5), ("Ann", "ANN", 1.0), ("O'BRIEN", "OBRIEN", None),
])
def test_trigram_similarity(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    got = df.select(trigram_similarity(trigrams(F.col("a")), trigrams(F.col("b")))).first()[0]
    if expected is not None:
        assert got == pytest.approx(expected)
    else:
        assert 0 < got < 1


def test_trigram_similarity_of_odd_names(spark):
    def plain(name):
        words = re.findall(r"[^\W_]+", name.lower())
        return {f"  {w} "[i:i + 3] for w in words for i in range(len(w) + 1)}

    names = ["", " ", "-", "A", "a b", "ANN MARY", "Mary-Ann", "ANANAN", "ANAN", "ŁUKASZ", "LUKASZ", "𝒜BC", "X 𝒜", "O'BRIEN", "4TH"]
    df = spark.createDataFrame([(a, b) for a in [*names, None] for b in [*names, None]], "a string, b string")
    similarity = trigram_similarity(trigrams(F.col("a")), trigrams(F.col("b")))
    for r in df.select("a", "b", similarity.alias("s")).collect():
        x, y = (plain(n or "") for n in (r.a, r.b))
        assert r.s == (len(x & y) / len(x | y) if x & y else 0.0), r


def test_pairs_without_a_common_trigram_need_each_set_once(spark):
    similarity = trigram_similarity(F.col("a"), F.col("b"))
    plan = spark.createDataFrame([], "a array<string>, b array<string>").filter(similarity > 0.5)
    condition = plan._jdf.queryExecution().optimizedPlan().toString().split("THEN")[0].split("WHEN")[1]
    assert "array_intersect" in condition and condition.count("a#") == condition.count("b#") == 1


def test_chunked_blocks_keep_every_pair(spark):
    from civicspark.operators import linkage as ops

    # made-up voters for the test: one block of 40 people sharing a placeholder birth date
    rows = [(i, f"0{i % 3}001", "SMITH", f"N{i}", "1900-01-01", "ACTIVE") for i in range(40)]
    rows += [(100, "01001", "JONES", "ANN", "1980-03-04", "ACTIVE"), (101, "02001", "JONES", "ANNA", "1980-04-03", "ACTIVE")]
    voters = spark.createDataFrame(rows, "voter_id long, county_fips string, last_name string, first_name string, "
                                         "dob string, registration_status string").selectExpr(
        "voter_id", "county_fips", "last_name", "first_name", "CAST(dob AS DATE) AS date_of_birth",
        "DATE '2020-01-01' AS registration_date", "registration_status")
    keys = ops.match_keys(voters)
    plain = ops._pairs(keys, {"E": "date_of_birth"}, ops._BASE, chunk_rows=10**9)
    chunked = ops._pairs(keys, {"E": "date_of_birth"}, ops._BASE, chunk_rows=7)
    want = sum(1 for i in range(40) for j in range(i + 1, 40) if i % 3 != j % 3)
    assert plain.count() == chunked.count() == want
    assert chunked.select("voter_id_a", "voter_id_b").distinct().count() == want
    tr = ops._pairs(keys, {"T": "dob_transposed"}, ops._BASE, chunk_rows=1)
    got = {(r["voter_id_a"], r["voter_id_b"]) for r in tr.collect()}
    # 1900-01-01 swapped is itself, so the placeholder block pairs again
    assert (100, 101) in got and len(got) == want + 1


def test_voters_are_shuffled_once_for_both_sides(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = linkage.fuzzy_pairs(spark, sf001)
        found.collect()
        # the voters and the block sizes
        assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("ReusedExchange") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_largest_blocks(spark, sf001):
    people = [p for p in _people(linkage.match_keys(spark, sf001)) if p["date_of_birth"]]
    sizes = {}
    for p in people:
        sizes[p["last_name_clean"], p["date_of_birth"]] = sizes.get((p["last_name_clean"], p["date_of_birth"]), 0) + 1
    want = sorted((-n, *block) for block, n in sizes.items())[:20]
    got = linkage.duplicate_block_sizes(spark, sf001).orderBy("rank").collect()
    assert [(-r.voters, r.last_name, r.dob) for r in got] == want
