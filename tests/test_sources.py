import os

from pyspark.sql import functions as F

from civicspark.operators import linkage
from civicspark.sources.tables import Warehouse


def test_review_list_equals_best_of_all_candidates(spark, sf01, odd):
    for base in (sf01, odd):
        voters = Warehouse(spark, base).voters
        keys = linkage.match_keys(voters).filter(F.col("date_of_birth").isNotNull())
        brute = linkage.suggest_suppression(linkage.best_match_per_pair(linkage.all_candidate_pairs(keys)))
        fast = linkage.duplicate_registrations(voters)
        assert brute.exceptAll(fast).count() == 0 and fast.exceptAll(brute).count() == 0
