import os

import pytest
from pyspark.sql import functions as F

from civicspark.operators import upsert


def _batch(spark, sf, condition):
    return spark.read.parquet(f"{sf}/raw_voter_rows.parquet").filter(condition)


def test_a_batch_of_one_voter_rewrites_one_bucket(spark, sf001, tmp_path):
    table = str(tmp_path)
    whole = _batch(spark, sf001, "true")
    upsert.merge_batch(spark, table, whole, buckets=5)
    before = upsert.current_folders(spark, table)[2]
    rows = sorted(map(tuple, upsert.read_table(spark, table).collect()), key=str)
    voter = upsert.read_table(spark, table).first().voter_id
    newer = whole.filter(F.trim("voter_id") == voter).limit(1).withColumns({"registration_date": F.lit("2031-02-03"), "last_name": F.lit("Moved")})
    upsert.merge_batch(spark, table, newer)
    after = upsert.current_folders(spark, table)[2]
    assert len(before) == 5 and sum(before[b] != after[b] for b in before) == 1
    assert len(next(os.walk(f"{table}/{(set(after.values()) - set(before.values())).pop()}"))[1]) == 1
    now = sorted(map(tuple, upsert.read_table(spark, table).collect()), key=str)
    assert len(now) == len(rows) and len(set(now) - set(rows)) == 1 and [r for r in now if r[0] == voter][0][1].upper() == "MOVED"


def test_an_unreadable_list_stops_the_merge(spark, sf001, tmp_path):
    os.makedirs(tmp_path / "commits")
    # made-up damage: the file is no Parquet
    (tmp_path / "commits" / "part-0.parquet").write_bytes(b"damaged")
    with pytest.raises(Exception, match="not a Parquet file"):
        upsert.merge_batch(spark, str(tmp_path), _batch(spark, sf001, "true"))
    assert os.listdir(tmp_path) == ["commits"]
