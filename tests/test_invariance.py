"""Results do not depend on how the input is partitioned, on the number of
shuffle partitions, or on the scan's bucket width."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline import tables
from fareline.operators.scan import BUCKET_CONF
from fareline.plans import history, metrics, routes

from conftest import assert_same_frames

PLANS = [
    ("per_route", lambda t, r: metrics.total_passengers_per_route(t, r)),
    ("route_history", lambda t, r: history.total_passengers_per_route_history(t, r)),
    ("leader_history", lambda t, r: history.passenger_leader_history(t)),
    ("hourly_low", lambda t, r: history.hourly_least_occupied_history(t)),
    ("versions", lambda t, r: routes.route_versions(r)),
    ("feed", lambda t, r: routes.route_update_feed(r)),
]


@pytest.mark.parametrize("name,plan", PLANS)
def test_partitioning_and_bucket_width_change_nothing(spark, odd_dir, name, plan):
    trips, log = tables.trips(spark, odd_dir), tables.route_log(spark, odd_dir)
    expected = plan(trips, log).collect()
    shuffled_trips = trips.repartition(7, F.rand(seed=3))
    shuffled_log = log.repartition(3, F.rand(seed=5))
    previous = (spark.conf.get(BUCKET_CONF, None), spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        for width, parts in [("1", "3"), ("86400", "11")]:
            spark.conf.set(BUCKET_CONF, width)
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got = plan(shuffled_trips, shuffled_log)
            assert_same_frames(got, spark.createDataFrame(expected, got.schema))
    finally:
        if previous[0] is None:
            spark.conf.unset(BUCKET_CONF)
        else:
            spark.conf.set(BUCKET_CONF, previous[0])
        spark.conf.set("spark.sql.shuffle.partitions", previous[1])
