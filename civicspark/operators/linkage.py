"""Possible duplicate registrations across counties.

Candidate pairs come from equi-joins on blocking keys (cleaned last name plus birth date, or
plus the day/month-swapped birth date), with the county and id tests as residual filters, so
no pair outside a block is ever formed. Blocks are cut into chunks by their size, and chunks meet
chunks, so a placeholder birth date with a common surname is spread over many tasks; every pair is
kept. Trigram sets are built only for the pairs that reach the similarity test.

Because every fuzzy pair also shares last name and birth date, the preference EXACT over
TRANSPOSED over FUZZY is applied by construction: one join labels
exact pairs, and transposed ones whose birth dates differ. No global de-duplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.similarity import trigram_similarity, trigrams
from ..session import checkpoint_root
from .components import connected_components

EXACT = "EXACT_LAST_DOB"
TRANSPOSED = "TRANSPOSED_DOB"
FUZZY = "FUZZY_FIRST_NAME"
MATCH_ORDER = [EXACT, TRANSPOSED, FUZZY]


def transpose_day_month(d: Column) -> Column:
    """The date with day and month swapped when the day is 12 or less, else null."""
    return F.when(F.dayofmonth(d) <= 12, F.make_date(F.year(d), F.dayofmonth(d), F.month(d)))


def match_keys(voters: DataFrame, statuses=("ACTIVE", "INACTIVE")) -> DataFrame:
    """Normalised keys of the voters that can be duplicates (status exactly in ``statuses``)."""
    v = voters.filter(F.col("registration_status").isin(list(statuses)))
    last = F.upper(F.trim(F.col("last_name")))
    first = F.upper(F.trim(F.col("first_name")))
    return v.select(
        "voter_id", "county_fips",
        last.alias("last_name_clean"), first.alias("first_name_clean"),
        F.substr(first, F.lit(1), F.lit(1)).alias("first_initial"),
        "date_of_birth",
        transpose_day_month(F.col("date_of_birth")).alias("dob_transposed"),
        "registration_date", "registration_status",
    )


# Rows of one block that a task sees from either side; it forms at most the square of this many pairs.
CHUNK_ROWS = 4_000


def _pairs(keys: DataFrame, forms: dict[str, str], cols: list[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Pairs with equal last names whose dates agree; counties differ; id a < id b.

    ``forms`` maps a match type to the date column of b (another one for each type) that is compared with
    a's birth date; each pair carries its ``match_type``. All forms share one join. A block holds the rows of
    one last name and date. Blocks without two voters, the most by far, leave first. In the others both sides are
    cut into as many chunks as their size needs, and each chunk of a meets each chunk of b in a group of its own.
    No pair is lost, and a common name with a placeholder date is spread over many tasks.
    """
    block = ["last_name_clean", "_date"]
    of_a, of_b = F.col("_column") == "date_of_birth", F.col("_column").isin(list(forms.values()))
    dates = [F.struct(F.lit(c).alias("_column"), F.col(c).alias("_date")) for c in dict.fromkeys(["date_of_birth", *forms.values()])]
    dated = keys.select("*", F.inline(F.array(*dates))).filter("_date IS NOT NULL")
    sizes = dated.groupBy(*block).agg(
        F.ceil(F.count("*") / chunk_rows).cast("int").alias("_chunks"),
        F.min(F.when(of_a, F.col("voter_id"))).alias("_lowest_a"), F.max(F.when(of_b, F.col("voter_id"))).alias("_highest_b"),
    ).filter("_lowest_a < _highest_b").drop("_lowest_a", "_highest_b")

    def chunked(rows: DataFrame, s: str, other: str, *more: Column) -> DataFrame:
        own = F.pmod(F.xxhash64("voter_id"), F.col("_chunks")).cast("int")
        return rows.join(sizes, block).select(
            *block, own.alias(f"_{s}"), F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias(f"_{other}"),
            *[F.col(c).alias(f"{c}_{s}") for c in dict.fromkeys([*cols, "date_of_birth"]) if c not in block], *more)

    match_type = F.coalesce(*[F.when(F.col("_column") == column, F.lit(form)) for form, column in forms.items()])
    # a's birth date is the date of the block, so both sides send the same columns and Spark can shuffle them once
    a = chunked(dated.filter(of_a), "a", "b").drop("date_of_birth_a")
    b = chunked(dated.filter(of_b), "b", "a", match_type.alias("match_type"))
    met = a.join(b, [*block, "_a", "_b"]).filter("county_fips_a != county_fips_b AND voter_id_a < voter_id_b")
    return met.withColumns({"last_name_clean_a": F.col("last_name_clean"), "last_name_clean_b": F.col("last_name_clean"),
                            "date_of_birth_a": F.col("_date")}).drop(*block, "_a", "_b")


_BASE = ["voter_id", "county_fips", "last_name_clean"]


def exact_pairs(keys: DataFrame) -> DataFrame:
    """Pairs in different counties with equal cleaned last name and birth date."""
    return _pairs(keys, {EXACT: "date_of_birth"}, _BASE).select(
        "voter_id_a", "voter_id_b", F.col("county_fips_a").alias("county_a"), F.col("county_fips_b").alias("county_b"),
        F.col("last_name_clean_a").alias("last_name"), F.col("date_of_birth_a").alias("dob"),
    )


def transposed_pairs(keys: DataFrame) -> DataFrame:
    """Pairs whose birth dates agree after swapping day and month of b's date."""
    return _pairs(keys, {TRANSPOSED: "dob_transposed"}, _BASE).select(
        "voter_id_a", "voter_id_b", F.col("county_fips_a").alias("county_a"), F.col("county_fips_b").alias("county_b"),
        F.col("last_name_clean_a").alias("last_name"), F.col("date_of_birth_a").alias("dob"),
    )


def fuzzy_pairs(keys: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Exact-key pairs with different first names whose trigram similarity exceeds ``threshold``.

    Trigram sets are built on the candidate pairs only (after the blocking join and the
    first-name test), which are far fewer than the voters.
    """
    p = _pairs(keys, {EXACT: "date_of_birth"}, _BASE + ["first_name_clean"])
    # Spark may test the similarity before the join's own conditions, so it is worked out only where those hold
    counts = (F.col("voter_id_a") < F.col("voter_id_b")) & (F.col("county_fips_a") != F.col("county_fips_b"))
    p = p.filter(F.col("first_name_clean_a") != F.col("first_name_clean_b")).withColumn(
        "similarity",
        F.when(counts, trigram_similarity(trigrams(F.col("first_name_clean_a")), trigrams(F.col("first_name_clean_b")))),
    )
    return p.filter(F.col("similarity") > threshold).select(
        "voter_id_a", "voter_id_b", F.col("first_name_clean_a").alias("first_name_a"),
        F.col("first_name_clean_b").alias("first_name_b"), F.col("last_name_clean_a").alias("last_name"),
        F.col("date_of_birth_a").alias("dob"), "similarity",
    )


def all_candidate_pairs(keys: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Exact, transposed and fuzzy candidates tagged with their match type, one row per
    candidate (a pair may appear under several types)."""
    cols = _BASE + ["first_name_clean", "registration_date", "registration_status"]
    found = _pairs(keys, {EXACT: "date_of_birth", TRANSPOSED: "dob_transposed"}, cols)
    similar = (F.col("match_type") == EXACT) & (F.col("first_name_clean_a") != F.col("first_name_clean_b")) & (
        trigram_similarity(trigrams(F.col("first_name_clean_a")), trigrams(F.col("first_name_clean_b"))) > threshold)
    types = F.when(similar, F.array("match_type", F.lit(FUZZY))).otherwise(F.array("match_type"))
    return _review_columns(found.withColumn("match_type", F.explode(types)))


def best_match_per_pair(candidates: DataFrame) -> DataFrame:
    """One row per pair: the most preferred match type (EXACT, TRANSPOSED, FUZZY)."""
    levels = F.array(*[F.lit(x) for x in MATCH_ORDER])
    w = Window.partitionBy("voter_id_a", "voter_id_b").orderBy(F.array_position(levels, F.col("match_type")))
    return candidates.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def _review_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "match_type", F.col("last_name_clean_a").alias("last_name"),
        F.col("date_of_birth_a").alias("dob"), "voter_id_a", F.col("county_fips_a").alias("county_a"),
        F.col("first_name_clean_a").alias("first_name_a"), F.col("registration_date_a").alias("reg_date_a"),
        F.col("registration_status_a").alias("status_a"), "voter_id_b", F.col("county_fips_b").alias("county_b"),
        F.col("first_name_clean_b").alias("first_name_b"), F.col("registration_date_b").alias("reg_date_b"),
        F.col("registration_status_b").alias("status_b"),
    )


def largest_blocks(keys: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest (last name, birth date) blocks of the duplicate search with their
    size and the number of counties in them (ties by name, then date); a distributed top-k."""
    b = keys.filter(F.col("date_of_birth").isNotNull()).groupBy("last_name_clean", "date_of_birth").agg(
        F.count(F.lit(1)).alias("voters"), F.count_distinct("county_fips").alias("counties")
    )
    order = [F.col("voters").desc(), F.col("last_name_clean").asc(), F.col("date_of_birth").asc()]
    top = b.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      F.col("last_name_clean").alias("last_name"), F.col("date_of_birth").alias("dob"),
                      "voters", "counties")


def suggest_suppression(pairs: DataFrame) -> DataFrame:
    """Which registration of a pair to suppress.

    b when only a is ACTIVE; a when only b is ACTIVE; otherwise the older registration: b
    when a's date is on or after b's, else a (also when a date is null).
    """
    sa, sb = F.col("status_a") == "ACTIVE", F.col("status_b") == "ACTIVE"
    pick = (
        F.when(sa & ~sb, F.col("voter_id_b"))
        .when(sb & ~sa, F.col("voter_id_a"))
        .when(F.col("reg_date_a") >= F.col("reg_date_b"), F.col("voter_id_b"))
        .otherwise(F.col("voter_id_a"))
    )
    return pairs.withColumn("suggest_suppress_voter_id", pick)


def duplicate_registrations(voters: DataFrame) -> DataFrame:
    """Review list of possible double registrations with match type and suggested suppression."""
    keys = match_keys(voters).filter(F.col("date_of_birth").isNotNull())
    cols = _BASE + ["first_name_clean", "registration_date", "registration_status"]
    found = _pairs(keys, {EXACT: "date_of_birth", TRANSPOSED: "dob_transposed"}, cols)
    # equal dates that also read the same with day and month swapped are exact matches only
    once = found.filter((F.col("match_type") == EXACT) | (F.col("date_of_birth_a") != F.col("date_of_birth_b")))
    return suggest_suppression(_review_columns(once))


def duplicate_groups(review: DataFrame) -> DataFrame:
    """Registrations of one person: every voter of a pair with its group and the registration to keep.

    Voters linked directly or through others form a group, named by its smallest id. An active
    registration is kept before an inactive one, then the latest, then the smallest id.
    """
    checkpoint_root(review.sparkSession)
    pairs = review.select(*[c for s in "ab" for c in (f"voter_id_{s}", f"status_{s}", f"reg_date_{s}")]).checkpoint()
    sides = [pairs.select(F.col(f"voter_id_{s}").alias("voter_id"), F.col(f"status_{s}").alias("status"),
                          F.col(f"reg_date_{s}").alias("registered")) for s in "ab"]
    groups = connected_components(pairs, "voter_id_a", "voter_id_b")
    members = sides[0].union(sides[1]).distinct().join(groups.withColumnRenamed("node", "voter_id"), "voter_id")
    age = F.coalesce(-F.unix_date("registered"), F.lit(2**31 - 1))
    best = members.groupBy("component").agg(
        F.count("*").alias("group_size"), F.min(F.struct(F.col("status") != "ACTIVE", age, "voter_id"))["voter_id"].alias("keep_voter_id"))
    return members.join(best, "component").select(
        "voter_id", F.col("component").alias("group_id"), "group_size", "keep_voter_id",
        (F.col("voter_id") == F.col("keep_voter_id")).alias("keep"))


def order_review_list(pairs: DataFrame) -> DataFrame:
    """Match type in preference order, then last name and birth date."""
    levels = F.array(*[F.lit(x) for x in MATCH_ORDER])
    return pairs.orderBy(F.array_position(levels, F.col("match_type")), "last_name", "dob", "voter_id_a", "voter_id_b")


def pairs_by_county(review: DataFrame) -> DataFrame:
    """Pairs per county pair and match type, and how many suggest suppressing a."""
    return review.groupBy("county_a", "county_b", "match_type").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("suggest_suppress_voter_id") == F.col("voter_id_a")).alias("suppress_a"),
    )
