"""Requests applied in runs against a plain loop over all requests."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from fareline import jobs, schemas, tables
from fareline.plans import routes
from fareline.plans.route_service import RouteLog, in_runs

from conftest import assert_same_frames
from fixtures import at


def final_routes(records, requests):
    """The route table by walking the requests in order; what exists is looked up among all entries so far."""
    entries = [(r.route_id, (r.ts, 0, r.seq), r) for r in records if r.route_id is not None]
    largest = max((e[0] for e in entries), default=0)
    for r in sorted(requests, key=lambda r: (r.ts, r.request_id)):
        place, route_id = (r.ts, 1, r.request_id), r.route_id
        if r.action == "add":
            route_id = largest + 1 if route_id is None else route_id
            largest = max(largest, route_id)
        elif r.action == "update":
            before = [e for e in entries if e[0] == route_id and e[1] < place]
            if not before or getattr(max(before, key=lambda e: e[1])[2], "deleted", False):
                continue
        else:
            continue
        entries.append((route_id, place, r))
    latest = {}
    for e in sorted(entries, key=lambda e: e[1]):
        latest[e[0]] = e[2]
    return {(k, r.origin, r.destination, r.capacity or 0, r.transport_type, r.operator_name, r.ts)
            for k, r in latest.items() if not getattr(r, "deleted", False)}


@pytest.fixture(scope="module")
def tangled(spark):
    """Made-up requests: given and missing ids mixed, deletes between them, equal times, updates of just-added routes."""
    pick = random.Random(8)
    records = [(pick.randint(1, 6), "A", "B", k, None, "Op", at(8, pick.randint(0, 59)), k, False) for k in range(12)]
    records += [(k, None, None, None, None, None, at(8, 10 * k), 100 + k, True) for k in range(1, 6)]
    requests = [
        (k, pick.choice(["add", "add", "update", "update", "update", "drop", None]), pick.choice([None, None, *range(1, 30)]),
         "C", None, pick.choice([None, k]), "Bus", None, at(8, pick.randint(0, 59)))
        for k in range(80)
    ]
    return spark.createDataFrame(records, schemas.ROUTE), spark.createDataFrame(requests, schemas.ROUTE_REQUEST)


@pytest.mark.parametrize("runs", [1, 2, 5])
def test_runs_come_to_the_same_routes(spark, tangled, runs):
    records, requests = tangled
    log = RouteLog(spark, records, tempfile.mkdtemp(prefix="fareline-routes-"))
    written = 0
    for run, part in enumerate(in_runs(requests, runs)):
        if run == 1:
            log.apply(part, run)  # a repeated run replaces itself
        written += log.apply(part, run).count()
    assert {tuple(r) for r in log.current_routes().collect()} == final_routes(records.collect(), requests.collect())
    refused = spark.read.parquet(f"{log.folder}/rejected")
    assert written + refused.count() == requests.count()
    assert spark.read.parquet(f"{log.folder}/published").count() == written


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_job_equals_the_loop(spark, request, which):
    folder = request.getfixturevalue(which)
    records, requests = tables.route_log(spark, folder), tables.read(spark, folder, tables.ROUTE_REQUESTS)
    got = jobs.route_requests_in_runs(spark, folder, runs=3)
    assert {tuple(r) for r in got.collect()} == final_routes(records.collect(), requests.collect())


def test_no_requests_leave_the_log(spark, small_dir):
    records = tables.route_log(spark, small_dir)
    log = RouteLog(spark, records, tempfile.mkdtemp(prefix="fareline-routes-"))
    assert in_runs(tables.read(spark, small_dir, tables.ROUTE_REQUESTS).where(F.lit(False)), 3) == []
    assert_same_frames(log.current_routes(), jobs.current_routes(spark, small_dir))


def test_updates_of_just_added_routes_are_accepted(spark):
    records = spark.createDataFrame([(6, "A", "B", 1, None, "Op", at(8, 0), 1, False)], schemas.ROUTE)
    requests = spark.createDataFrame(
        [(1, "add", None, "A", "B", 5, "Bus", "Op", at(9, 0)), (2, "update", 7, "A", "C", 6, "Bus", "Op", at(9, 0)),
         (3, "update", 8, "A", "C", 6, "Bus", "Op", at(9, 1)), (4, "add", 8, "A", "B", 5, "Bus", "Op", at(9, 2))],
        schemas.ROUTE_REQUEST)
    found = routes.update_routes(requests, records, routes.add_routes(requests, records))
    assert {r.request_id: (r.accepted, r.reason) for r in found.collect()} == {2: (True, None), 3: (False, "unknown_route")}
