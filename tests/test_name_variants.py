import datetime
import itertools

import pytest
from pyspark.sql import functions as F

from civicspark.operators import name_variants as ops
from civicspark.operators.linkage import match_keys
from civicspark.plans import linkage
from tests.oracle import assert_matches

VOTER = ("voter_id long, last_name string, first_name string, county_fips string, date_of_birth date, registration_date date, "
         "registration_status string")


def _voters(spark, people):
    """Made-up voters (last name, first name, county, birth date), numbered from 1."""
    return spark.createDataFrame([(i + 1, last, first, county, born, None, "ACTIVE") for i, (last, first, county, born) in enumerate(people)], VOTER)


def test_bob_and_robert_are_found(spark):
    # made up: 40 people registered twice, four as Bob and Robert, one as Bob and Ann; the others keep their names
    people = []
    for i in range(40):
        born = datetime.date(1950 + i, 3, 4)
        names = ("Bob ", "robert") if i < 4 else ("Bob", "Ann") if i == 4 else (f"N{i}", f"N{i}")
        people += [(f"L{i}", names[0], "01001", born), (f"L{i}", names[1], "02001", born)]
    unknown = datetime.date(1900, 1, 1)
    people += [("X", "Bob", "01001", unknown), ("X", "Robert", "02001", unknown)]
    found = ops.nickname_pairs(match_keys(_voters(spark, people))).collect()
    assert sorted((r.voter_id_a, r.voter_id_b, r.first_name_a, r.first_name_b, r.shared) for r in found) == [
        (2 * i + 1, 2 * i + 2, "BOB", "ROBERT", 4) for i in range(4)]
    assert ops.nickname_pairs(match_keys(_voters(spark, people).limit(0))).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_nicknames_equal_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches(linkage.nickname_registrations(spark, base), linkage.NICKNAME_REGISTRATIONS_SQL, base)


def _edits(name, letters):
    """All names one typing error away, made one by one."""
    cuts = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (near | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {name}


def test_misspelt_names_equal_a_plain_search(spark):
    names = ["".join(p) for n in range(1, 4) for p in itertools.product("AÉ-", repeat=n)] + ["ABCA", "BCAA", "O'NEIL", "ONEIL", "𝒜BC", "BC"]
    born = datetime.date(1980, 1, 2)
    people = [(name, "Kim", f"{i % 4:05d}", born) for i, name in enumerate(names)]
    people += [("ABCA", "Kim", None, born), ("ABC", "Lee", "09001", born), ("ABCA", "Kim", "09001", None)]
    letters = sorted(set("".join(names)))
    want = {(i + 1, j + 1) for i, a in enumerate(people[: len(names)]) for j, b in enumerate(people[: len(names)])
            if i < j and a[2] != b[2] and b[0] in _edits(a[0], letters)}
    found = [(r.voter_id_a, r.voter_id_b) for r in ops.misspelt_pairs(match_keys(_voters(spark, people))).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_names_one_error_apart_share_an_end(spark):
    pairs = [(name, near) for n in range(9) for name in ["ABCDEFGH"[:n]] for near in _edits(name, "AÉ")]
    ends = spark.createDataFrame(pairs, "a string, b string").select("a", ops.shortened(F.col("a")).alias("x"), ops.shortened(F.col("b")).alias("y"))
    assert ends.filter(~F.arrays_overlap("x", "y")).count() == 0
    # the index stays small: two rows for a name of six letters or more, never over four
    assert {r.a: len(r.x) for r in ends.filter("length(a) > 5").collect()} == {"ABCDEF": 2, "ABCDEFG": 2, "ABCDEFGH": 2}
    assert ends.filter(F.size("x") > 4).count() == 0


def test_misspelt_names_of_odd_rows(spark):
    born = datetime.date(1980, 1, 2)
    people = [("Torres", "Kim", "01001", born), ("Tores", "Kim", "02001", born), (None, "Kim", "03001", born), ("", "Kim", "04001", born),
              ("T", "Kim", "05001", born), ("Torres", None, "06001", born), ("Tores", None, "07001", born)]
    voters = _voters(spark, people)
    found = ops.misspelt_pairs(match_keys(voters.union(voters.filter("voter_id = 2"))))
    # a voter who stands twice in the file is paired twice; missing names match nothing, empty ones are one letter from T
    assert sorted((r.voter_id_a, r.voter_id_b) for r in found.collect()) == [(1, 2), (1, 2), (4, 5)]


def test_shortened_names_are_never_broadcast(spark):
    born = datetime.date(1980, 1, 2)
    found = ops.misspelt_pairs(match_keys(_voters(spark, [("ABC", "Kim", "01001", born), ("AC", "Kim", "02001", born)])))
    assert [(r.voter_id_a, r.voter_id_b) for r in found.collect()] == [(1, 2)]
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "form#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_misspelt_names_of_the_voter_file(spark, sf01):
    found = linkage.misspelt_registrations(spark, sf01)
    assert found.filter((F.col("voter_id_a") >= F.col("voter_id_b")) | (F.col("last_name_a") == F.col("last_name_b"))).count() == 0
