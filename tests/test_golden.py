"""The thirteen metrics on a hand-built fixture whose answers are known."""

from __future__ import annotations

import pytest

from fareline.plans import history, metric_rows, metrics, named

from fixtures import GOLDEN_ROUTES, GOLDEN_TRIPS, at, route_log, trips


@pytest.fixture(scope="module")
def golden(spark):
    return trips(spark, GOLDEN_TRIPS), route_log(spark, GOLDEN_ROUTES)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_total_passengers_per_route(golden):
    t, r = golden
    assert rows(metrics.total_passengers_per_route(t, r)) == [(1, "Bus", 45), (2, "Metro", 55), (3, "Taxi", 12)]
    assert history.total_passengers_per_route_history(t, r).count() == 6


def test_available_seats(golden):
    _, r = golden
    assert rows(metrics.available_seats_per_route(r)) == [(1, "Bus", 100), (2, "Metro", 80), (3, "Taxi", 10)]


def test_occupancy_per_trip(golden):
    t, _ = golden
    got = [x.occupancy_percentage for x in metrics.occupancy_percentage_per_trip(t).orderBy("seq").collect()]
    assert got == [40.0, 20.0, 5.0, 90.0, 50.0, 30.0, 25.0, 28.13]


def test_per_route_not_grand_total(golden):
    t, _ = golden
    assert rows(metrics.total_passengers_for_all_trips(t)) == [(1, 45), (2, 55), (3, 12), (9, 9)]
    assert rows(named.grand_total_passengers(t)) == [(121,)]


def test_inflated_capacity_and_occupancy(golden):
    t, r = golden
    assert rows(metrics.total_seating_capacity(r)) == [(340,)]
    assert rows(named.current_seating_capacity(r)) == [(190,)]
    (pct,) = rows(metrics.total_occupancy_percentage(t, r))[0]
    assert pct == pytest.approx(35.588235294117645)
    assert history.total_occupancy_percentage_history(t, r).count() == 11


def test_per_type_average_and_peak(golden):
    t, _ = golden
    assert rows(metrics.average_passengers_per_transport_type(t)) == [
        ("Bus", 22.5), ("Metro", 20.0), ("Scooter", 9.0), ("Taxi", 6.0), ("Train", 17.5)]
    assert rows(metrics.transport_type_with_max_passengers(t)) == [
        ("Bus", 45), ("Metro", 20), ("Scooter", 9), ("Taxi", 12), ("Train", 35)]


def test_least_occupied_route_uses_route_type_as_of(golden):
    t, r = golden
    assert rows(metrics.least_occupied_route_per_transport_type(t, r)) == [
        ("Bus", 1, 5.0), ("Metro", 2, 25.0), ("Taxi", 3, 30.0), ("Train", 2, 20.0)]


def test_leaders(golden):
    t, _ = golden
    assert rows(metrics.operator_with_max_occupancy(t)) == [("global", 90.0)]
    assert rows(named.max_occupancy_operator_named(t)) == [("Operator3", 90.0)]
    assert rows(metrics.passenger_with_most_trips(t)) == [("Passenger2", 3)]
    assert rows(metrics.most_used_transport_type_last_hour(t)) == [("Bus", at(8, 0), 2)]
    assert rows(metrics.least_occupied_transport_type_last_hour(t)) == [("Train", at(8, 0), 20.0)]


def test_histories_end_at_final_values(golden):
    t, r = golden
    last = history.passenger_leader_history(t).orderBy("ts", "seq").collect()[-1]
    assert (last.passenger_name, last.trip_count) == ("Passenger2", 3)
    hist = metric_rows.metric_history(t, r)
    assert hist.select("metric_type").distinct().count() == 13
    assert hist.select("metric_id").distinct().count() == hist.count()
    assert metric_rows.all_metrics(t, r).select("metric_type").distinct().count() == 13


def test_capacity_zero_and_nulls(spark):
    t = trips(spark, [
        (1, at(8, 0), "a", 1, "Bus", "Op", 0, 5, "P"),
        (2, at(8, 1), "b", 1, None, None, 10, 0, None),
    ])
    r = route_log(spark, [(1, at(7, 0), 1, 10, "Bus")])
    assert [x.occupancy_percentage for x in metrics.occupancy_percentage_per_trip(t).orderBy("seq").collect()] == [0.0, 0.0]
    assert rows(metrics.least_occupied_transport_type_last_hour(t)) == [("Bus", at(8, 0), 0.0)]
    assert rows(metrics.least_occupied_route_per_transport_type(t, r)) == [("Bus", 1, 0.0)]
    # capacity 0 is left out; the remaining trip has no operator, so no row at all
    assert rows(metrics.operator_with_max_occupancy(t)) == []
    assert rows(metrics.trips_per_passenger(t)) == [("P", 1)]


def test_every_trip_empty(spark):
    t = trips(spark, [(1, at(8, 0), "a", 1, "Bus", "Op", 10, 0, "P")])
    assert rows(metrics.operator_with_max_occupancy(t)) == [("", 0.0)]


def test_delete_ends_route_and_same_time_change_is_seen(spark):
    r = route_log(spark, [
        (1, at(8, 0), 1, 10, "Bus"),
        (2, at(9, 0), 1, 20, "Metro"),
        (3, at(10, 0), 1, None, None, True),
    ])
    t = trips(spark, [
        (1, at(9, 0), "a", 1, "Bus", "Op", 10, 5, "P"),
        (2, at(10, 30), "b", 1, "Bus", "Op", 10, 5, "P"),
    ])
    assert rows(metrics.total_passengers_per_route(t, r)) == [(1, "Metro", 5)]
    assert rows(metrics.available_seats_per_route(r)) == []
    assert rows(metrics.total_seating_capacity(r)) == [(30,)]


def test_trips_without_routes(spark):
    t = trips(spark, [(1, at(8, 0), "a", 1, "Bus", "Op", 10, 5, "P")])
    r = route_log(spark, []).limit(0)
    for df in [metrics.total_passengers_per_route(t, r), metrics.available_seats_per_route(r),
               metrics.total_seating_capacity(r), metrics.total_occupancy_percentage(t, r),
               metrics.least_occupied_route_per_transport_type(t, r)]:
        assert df.count() == 0


def test_same_trip_twice_counts_twice(spark):
    row = (1, at(8, 0), "a", 1, "Bus", "Op", 10, 5, "P")
    t = trips(spark, [row, row])
    assert rows(metrics.total_passengers_for_all_trips(t)) == [(1, 10)]
    assert sorted(x.total_passengers for x in history.total_passengers_for_all_trips_history(t).collect()) == [5, 10]
    assert sorted(x.trip_count for x in history.passenger_leader_history(t).collect()) == [1, 2]


def test_unchanged_resend_counts_in_capacity_but_not_in_feed(spark):
    from fareline.plans import routes

    r = route_log(spark, [(1, at(8, 0), 1, 10, "Bus"), (2, at(9, 0), 1, 10, "Bus"), (3, at(10, 0), 1, 12, "Bus")])
    assert rows(metrics.total_seating_capacity(r)) == [(32,)]
    assert [x.seq for x in routes.route_update_feed(r).collect()] == [3]
