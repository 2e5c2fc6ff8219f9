"""Each voter's chance to vote in the coming general election, from what similar voters did before.

Voters are alike when they did the same in the last three general elections: voted, stayed away, or
were not registered yet. How often such voters, of the same age group, came to the previous election, given
the three before that, is the chance for the coming one. Rare groups lean towards the common rate of their
history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .name_variants import UNKNOWN_BIRTH

#: General elections take place every second year; this many earlier ones form a voter's history.
CYCLE, HISTORY = 2, 3
#: A group's own rate counts as much as the rate it leans towards when it has this many voters.
LEAN = 50.0


def _registered_by(year: int) -> Column:
    """Registered before November of the year; an unknown date counts as long ago."""
    return F.coalesce(F.col("registration_date") < F.make_date(F.lit(year), F.lit(11), F.lit(1)), F.lit(True))


def _features(year: int) -> dict[str, Column]:
    """History and age group of a voter on the eve of the election of ``year``."""
    def past(y: int) -> Column:
        return F.when(F.array_contains("years", y), "V").when(_registered_by(y), "S").otherwise("-")

    age = F.when(F.col("date_of_birth") != F.lit(UNKNOWN_BIRTH).cast("date"), year - F.year("date_of_birth"))
    return {"history": F.concat(*[past(year - CYCLE * i) for i in range(1, HISTORY + 1)]),
            "age_group": F.coalesce(F.least(F.floor(age / 15), F.lit(5)).cast("int"), F.lit(-1))}


def voter_turnout_scores(voters: DataFrame, ballots: DataFrame, election_year: int = 2024) -> DataFrame:
    """``voter_id, probability`` of every active voter registered before November of ``election_year``.

    Only ballots of earlier years are read. Without any earlier vote history everyone's chance is one half.
    """
    earlier = ballots.filter((F.col("election_type") == "GENERAL") & (F.col("election_year") < election_year))
    voted = earlier.groupBy("voter_id").agg(F.collect_set("election_year").alias("years"))
    known = voters.filter(F.col("registration_status") == "ACTIVE").select("voter_id", "registration_date", "date_of_birth").join(
        voted, "voter_id", "left").withColumn("years", F.coalesce("years", F.array().cast("array<int>")))
    last = election_year - CYCLE
    seen = known.filter(_registered_by(last)).select(
        *[c.alias(n) for n, c in _features(last).items()], F.array_contains("years", last).alias("came")).groupBy("history", "age_group").agg(
        F.count("*").alias("n"), F.count_if("came").alias("came"))
    # at most 27 histories and 7 age groups, whatever the number of voters
    groups = {(r.history, r.age_group): (r.n, r.came) for r in seen.collect()}
    total, came = (sum(g[i] for g in groups.values()) for i in (0, 1))
    overall = came / total if came else 0.5

    def rate(part: list[tuple[int, int]], towards: float) -> float:
        return (sum(c for _, c in part) + LEAN * towards) / (sum(n for n, _ in part) + LEAN)

    chances = []
    for history in sorted({h for h, _ in groups}):
        common = rate([g for (h, _), g in groups.items() if h == history], overall)
        chances += [(f"{history}{age}", rate([g], common)) for (h, age), g in groups.items() if h == history] + [(history, common)]
    table = F.create_map(*[F.lit(x) for pair in chances for x in pair]) if came else F.lit(None).cast("map<string,double>")
    now = known.filter(_registered_by(election_year)).select("voter_id", *[c.alias(n) for n, c in _features(election_year).items()])
    chance = F.coalesce(F.try_element_at(table, F.concat("history", "age_group")), F.try_element_at(table, F.col("history")), F.lit(overall))
    return now.select("voter_id", chance.alias("probability"))
