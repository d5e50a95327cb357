"""Columns named like an operator's helpers come through unchanged."""

import pytest
from pyspark.sql import functions as F

from tidewater.llm import contamination, near_duplicates, similar_lines

HELPERS = ["removed", "line_doc_", "left_", "copy_", "kept_id_", "places", "hit_id", "items_", "w_", "other"]
TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


@pytest.mark.parametrize("change", [
    similar_lines.without_repeated_lines,
    near_duplicates.without_near_duplicates,
    lambda docs: contamination.mark_contaminated(docs, docs.sparkSession.createDataFrame([("b", TEXT)], "item_id string, text string")),
], ids=["lines", "near_duplicates", "contamination"])
def test_other_columns_pass_through(spark, change):
    docs = spark.createDataFrame([(1, TEXT), (2, "nothing like it at all"), (3, None), (None, "no id")], "doc_id long, text string")
    docs = docs.select(*[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in HELPERS], "doc_id", "text")
    out = change(docs)
    assert out.columns[: len(docs.columns)] == docs.columns
    assert {tuple(r)[: len(docs.columns)] for r in out.collect()} == {tuple(r) for r in docs.collect()}
