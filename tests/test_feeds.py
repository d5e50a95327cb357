"""A feed read in portions gives each of its rows once, wherever the stream stops."""

import pyarrow as pa
import pytest

from tidewater.sources import feeds
from tidewater.sources.feeds import Feed, ingest_feed


class Numbers(Feed):
    """Position i holds row i // 2, so every row is delivered twice, often in two portions."""

    schema = "seq bigint, name string"

    def __init__(self, length: int):
        self.length = length

    def reached(self) -> int:
        return self.length

    def fetch(self, start, end):
        yield pa.RecordBatch.from_pydict({"seq": [i // 2 for i in range(start, end)], "name": [f"row {i // 2}" if i % 10 > 1 else None for i in range(start, end)]})


@pytest.mark.parametrize("stops", [[1001], [0, 1, 500, 501, 501, 1001, 1001]])
def test_every_row_once_wherever_the_stream_stops(spark, tmp_path, monkeypatch, stops):
    monkeypatch.setattr(feeds, "TASK_POSITIONS", 100)
    for stop in stops:
        table = ingest_feed(spark, Numbers(stop), ["seq"], str(tmp_path / "table"), str(tmp_path / "checkpoint"))
        assert sorted(map(tuple, table.collect())) == [(i, f"row {i}" if i % 5 else None) for i in range((stop + 1) // 2)]
