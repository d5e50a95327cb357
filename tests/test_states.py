"""Folded states equal the sum over all batches, with few files, wherever a batch was interrupted."""

import pytest
from pyspark.sql import functions as F

from tidewater.streaming.states import StoredStates


def totals(states):
    return states.groupBy("k").agg(F.sum("n").alias("n"))


def test_files_stay_few_and_totals_exact(spark, tmp_path):
    def batch(i):
        return spark.createDataFrame([(i % 3, i), (7, 1)], "k int, n long").coalesce(1)

    interrupted = []

    def fold(states):
        if interrupted:
            raise InterruptedError(interrupted.pop())
        return totals(states)

    stored, most = StoredStates(spark, str(tmp_path), "k int, n long", fold, every=3), 0
    for i in range(20):
        if i == 11:  # a batch that folds stops midway and is run again
            interrupted.append("stopped")
            with pytest.raises(InterruptedError):
                stored.add(batch(i), i)
            assert {r.k: r.n for r in stored.read().collect()}[7] == 11
        stored.add(batch(i), i)
        if i % 5 == 0:
            stored.add(batch(i), i)  # replayed after its manifest was written
        most = max(most, len(list(tmp_path.rglob("*.parquet"))))
    want = {k: sum(i for i in range(20) if i % 3 == k) for k in range(3)} | {7: 20}
    assert {r.k: r.n for r in stored.read().collect()} == want
    assert most <= 6 + 2 * 8 + 2  # recent states, two folded folders of at most 8 files, two manifests
