import pytest
from pyspark.sql import functions as F

from civicspark.functions.text import pad_code, title_case, zip5


def test_field_laws(spark):
    df = spark.createDataFrame(
        [("O'BRIEN-SMITH  3RD", "2134", "1001"), ("x", "02134-5678", "1234567"), ("y", "2134-5678", " 6037")],
        "name string, zip string, fips string",
    )
    rows = df.select(title_case(F.col("name")), zip5(F.col("zip")), pad_code(F.col("fips"), 5)).collect()
    assert [tuple(r) for r in rows] == [
        ("O'Brien-Smith  3Rd", "02134", "01001"), ("X", "02134", "1234567"), ("Y", None, "06037"),
    ]
