"""One unit with an extreme clock fails no job and leaves the other units' results as they were."""

from __future__ import annotations

import datetime as dt

from brute import write_record

from plantflow.kinds import ENVELOPE_SCHEMA
from plantflow.plans import analytics, monitoring

NOW = 1_772_323_200_000


def test_extreme_times_keep_their_readings_in_the_counts(spark, scratch):
    # Made-up readings: one unit in time, one at each end of the 64-bit range.
    sent = [("fine", NOW - 5), ("past", -(2**63)), ("ahead", 2**63 - 1)]
    arrival = dt.datetime.fromtimestamp(NOW / 1000, dt.timezone.utc)
    for table, topic, n in (("hx_messages", "hx-topic", 6), ("distillation_messages", "distillation-topic", 5)):
        rows = [(None, write_record(u, t, [1.0] * n), topic, 0, i, arrival, 0) for i, (u, t) in enumerate(sent)]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{scratch}/{table}.parquet")
    lags = {r.uuid: (r.messages, r.late_messages, r.early_messages, r.max_lag_ms) for r in monitoring.arrival_lag(spark, scratch).collect()}
    assert lags == {"fine": (1, 0, 0, 5), "past": (1, 1, 0, 2**63 - 1), "ahead": (1, 0, 1, NOW - (2**63 - 1))}
    hours = analytics.approx_units_per_hour(spark, scratch).where("topic = 'hx-topic'").collect()
    assert len(hours) == 3 and all(r.units == 1 for r in hours)
