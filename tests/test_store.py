"""The block store: states of inputs, and CSV files that read back equal."""

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.tables import assemble_blocks


def test_names_that_differ_in_case_clash(spark):
    one = spark.range(2).withColumnRenamed("id", "SK_ID_CURR")
    with pytest.raises(ValueError, match="repeats columns"):
        assemble_blocks({"a": one.withColumn("Sum", F.lit(1)), "b": one.withColumn("SUM", F.lit(1))})
