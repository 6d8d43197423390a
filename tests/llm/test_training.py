import numpy as np
import pytest
from pyspark.sql import functions as F

from waymark.llm import training


@pytest.mark.parametrize(("n_rows", "length"), [(500, 37), (500, 16), (3, 37), (0, 5)])
def test_aggregate_vector_sums_across_blocks_and_partition_groups(
    spark, monkeypatch, n_rows, length
):
    monkeypatch.setattr(training, "SUM_BLOCK", 8)
    monkeypatch.setattr(training, "SUM_TEAM", 2)

    def accumulate(totals, batch):
        ids = batch["id"].to_numpy()
        np.add.at(totals, ids * ids % length, (ids - 100) << 40)

    input_df = spark.range(0, n_rows, numPartitions=5).withColumn("text", F.lit("word"))
    expected = [
        sum((n - 100) << 40 for n in range(n_rows) if n * n % length == index)
        for index in range(length)
    ]
    assert training.aggregate_vector(input_df, accumulate, length).tolist() == expected
