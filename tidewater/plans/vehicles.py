"""Jobs over ``vehicle_reports``: position reports of cars."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.common import distinct_deliveries
from tidewater.session import python_partitions, ship_package
from tidewater.sources.tables import load


def _delta_panes(threshold: float, pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("seq")
    seqs = pdf["seq"].to_numpy()
    tss = pdf["ts_us"].to_numpy()
    dist = pdf["distance"].to_numpy()
    speed = pdf["speed"].to_numpy(dtype="float64", na_value=float("nan"))
    out = []
    anchor = dist[0]
    top = float("nan")
    for i in range(len(pdf)):
        if speed[i] == speed[i] and not (top >= speed[i]):
            top = speed[i]
        if i > 0 and dist[i] - anchor > threshold:
            out.append((seqs[i], tss[i], dist[i], None if top != top else int(top)))
            anchor = dist[i]
            top = float("nan")
    frame = pd.DataFrame(out, columns=["fire_seq", "fire_us", "distance", "max_speed"])
    frame["car_id"] = pdf["car_id"].iloc[0]
    return frame


def delta_trigger(reports: DataFrame, threshold: float = 10_000.0) -> DataFrame:
    """Per car, fire whenever the distance since the last firing report exceeds ``threshold``.

    The first report is the first anchor; a firing report closes its pane and
    becomes the next anchor, so the rule depends on the previous firing and is a
    sequential scan per car (in ``seq`` order) rather than a column expression.
    One car's reports follow its driving time, not the size of the fleet.
    """
    rows = reports.select("car_id", "seq", F.unix_micros("ts").alias("ts_us"), "distance", "speed")
    ship_package(reports.sparkSession)
    rows = rows.repartition(python_partitions(reports.sparkSession), "car_id")
    def panes(pdf):
        return _delta_panes(threshold, pdf)

    fired = rows.groupBy("car_id").applyInPandas(
        panes,
        "fire_seq bigint, fire_us bigint, distance double, max_speed int, car_id int")
    return fired.select("car_id", "fire_seq", F.timestamp_micros("fire_us").alias("fire_ts"), "distance",
                        "max_speed")


def vehicle_delta_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top speed of each car over every stretch of more than ten kilometres."""
    return delta_trigger(distinct_deliveries(load(spark, data_dir, "vehicle_reports")))


# Each car's reports walked in seq order, carrying the anchor distance and the top speed
# of the open stretch (DuckDB dialect).
DELTA_FIRINGS_SQL = """
WITH RECURSIVE r AS (
  SELECT car_id, seq, ts, distance, speed, row_number() OVER (PARTITION BY car_id ORDER BY seq) AS rn
  FROM (SELECT DISTINCT * FROM vehicle_reports)),
s AS (
  SELECT car_id, rn, seq, ts, distance, distance AS anchor, speed AS top, false AS fired FROM r WHERE rn = 1
  UNION ALL
  SELECT r.car_id, r.rn, r.seq, r.ts, r.distance,
         CASE WHEN r.distance - s.anchor > 10000 THEN r.distance ELSE s.anchor END,
         CASE WHEN s.fired OR s.top IS NULL THEN r.speed WHEN r.speed IS NULL THEN s.top
              ELSE greatest(s.top, r.speed) END,
         r.distance - s.anchor > 10000
  FROM s JOIN r ON r.car_id = s.car_id AND r.rn = s.rn + 1)
SELECT car_id, seq AS fire_seq, make_timestamp(epoch_us(ts)) AS fire_ts, distance, top AS max_speed
FROM s WHERE fired
"""
