"""Possible duplicate registrations whose names differ: nicknames and typing errors.

Nicknames are learnt from the voter file itself. People who share last name and birth date in two
counties are often one person, so two first names that meet there far more often than chance allows
are variants of one name.

Typing errors are found through an index of names by their first and last letters. One error can't change
both ends of a name, so two names that are one error apart share an end, and an equality join finds
them. Only people with equal birth dates and first names meet, and equal names are joined once, however many
voters bear them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .linkage import EXACT, _BASE, _pairs

#: Birth date that stands for an unknown one.
UNKNOWN_BIRTH = "1900-01-01"


def _known_birth(keys: DataFrame) -> DataFrame:
    return keys.filter(F.col("date_of_birth") != F.lit(UNKNOWN_BIRTH).cast("date"))


def name_variants(keys: DataFrame, pairs: DataFrame, least_shared: int = 3, deviations: float = 7.0) -> DataFrame:
    """First names that stand for each other: ``name_1 < name_2, shared, expected``.

    ``pairs`` holds pairs of voters with different ``first_name_clean_a`` and ``_b``. ``shared`` counts those with
    both names, ``expected`` how many there would be if names met by chance. Variants have at least
    ``least_shared`` pairs and exceed the expected number by ``deviations`` times its square root.
    """
    whole = keys.count()
    used = keys.groupBy(F.col("first_name_clean").alias("name")).agg((F.count("*") / F.lit(float(max(whole, 1)))).alias("share"))
    same = used.agg(F.coalesce(F.sum(F.col("share") ** 2), F.lit(0.0)).alias("same")).first().same
    met = pairs.groupBy(F.least("first_name_clean_a", "first_name_clean_b").alias("name_1"),
                        F.greatest("first_name_clean_a", "first_name_clean_b").alias("name_2")).agg(F.count("*").alias("shared"))
    total = pairs.count()
    shares = [used.select(F.col("name").alias(f"name_{i}"), F.col("share").alias(f"share_{i}")) for i in (1, 2)]
    found = met.filter(F.col("shared") >= least_shared).join(shares[0], "name_1").join(shares[1], "name_2")
    chance = F.lit(2.0 * total) * F.col("share_1") * F.col("share_2") / F.lit(max(1.0 - same, 1e-300))
    return found.withColumn("expected", chance).filter(
        F.col("shared") > F.col("expected") + deviations * F.sqrt("expected")).select("name_1", "name_2", "shared", "expected")


def nickname_pairs(keys: DataFrame) -> DataFrame:
    """Pairs of registrations in two counties with equal last name and birth date whose first names are variants."""
    checkpoint_root(keys.sparkSession)
    pairs = _pairs(_known_birth(keys), {EXACT: "date_of_birth"}, _BASE + ["first_name_clean"]).filter(
        "first_name_clean_a != first_name_clean_b").select(
        "voter_id_a", "voter_id_b", F.col("last_name_clean_a").alias("last_name"), F.col("date_of_birth_a").alias("dob"),
        "first_name_clean_a", "first_name_clean_b").checkpoint()
    variants = name_variants(keys, pairs)
    named = pairs.withColumns({"name_1": F.least("first_name_clean_a", "first_name_clean_b"),
                               "name_2": F.greatest("first_name_clean_a", "first_name_clean_b")})
    return named.join(variants, ["name_1", "name_2"]).select(
        "voter_id_a", "voter_id_b", "last_name", "dob", F.col("first_name_clean_a").alias("first_name_a"),
        F.col("first_name_clean_b").alias("first_name_b"), "shared", "expected")


def shortened(name: Column) -> Column:
    """The ends of a name, two letters each: names one typing error apart share one of them.

    The ends must leave a letter between them in the shorter of two names, as swapped letters could touch both.
    So names under six letters also have shorter ends, for the names that are one letter shorter or longer.
    """
    sizes = [F.greatest(F.lit(0), F.least(F.lit(2), F.floor((F.length(name) - less) / 2))).cast("int") for less in (1, 2)]
    return F.array_distinct(F.array(*[
        end for size in sizes for end in (F.concat(F.left(name, size), F.lit("-")), F.concat(F.lit("-"), F.right(name, size)))]))


def one_error_apart(a: Column, b: Column) -> Column:
    """Exactly one character added, missing or replaced, or two neighbouring ones swapped."""
    swapped = F.transform(F.sequence(F.lit(1), F.greatest(F.length(b) - 1, F.lit(1))), lambda i: F.concat(
        F.substr(b, F.lit(1), i - 1), F.substr(b, i + 1, F.lit(1)), F.substr(b, i, F.lit(1)), F.substr(b, i + 2)))
    distance = F.levenshtein(a, b, 2)  # -1 beyond 2; swapped neighbours count as 2, and few names come that close
    return (distance > 0) & ((distance == 1) | ((F.length(a) == F.length(b)) & F.array_contains(swapped, a)))


def misspelt_pairs(keys: DataFrame) -> DataFrame:
    """Pairs of registrations in two counties, equal but for one typing error in the last name."""
    shared = ["date_of_birth", "first_name_clean"]
    people = _known_birth(keys).select(*shared, F.col("last_name_clean").alias("last"), "voter_id", "county_fips")
    forms = people.select(*shared, "last").distinct().select(
        *shared, "last", F.explode(shortened(F.col("last"))).alias("form"))
    # Spark sizes the forms by the few bytes of the names before them, and would broadcast what outgrows the driver
    met = forms.withColumnRenamed("last", "last_1").join(forms.withColumnRenamed("last", "last_2").hint("merge"), [*shared, "form"]).filter(
        F.col("last_1") < F.col("last_2")).select(*shared, "last_1", "last_2").distinct().filter(
        one_error_apart(F.col("last_1"), F.col("last_2")))
    first, second = (people.toDF(*shared, f"last_{i}", f"voter_{i}", f"county_{i}") for i in (1, 2))
    found = met.join(first, [*shared, "last_1"]).join(second, [*shared, "last_2"]).filter("county_1 != county_2 AND voter_1 != voter_2")
    ordered = F.col("voter_1") < F.col("voter_2")

    def side(name: str, a: bool) -> Column:
        return F.when(ordered == F.lit(a), F.col(f"{name}_1")).otherwise(F.col(f"{name}_2"))

    return found.select(side("voter", True).alias("voter_id_a"), side("voter", False).alias("voter_id_b"),
                        side("last", True).alias("last_name_a"), side("last", False).alias("last_name_b"),
                        F.col("first_name_clean").alias("first_name"), F.col("date_of_birth").alias("dob"))
