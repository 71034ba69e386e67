"""Fleet plans, settlement and release against plain Python versions of their rules."""

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from farebox.plans import fleet, handover
from farebox.schema import RAW_SCHEMA, STORED_COLUMNS, STORED_SCHEMA

DAY = dt.datetime(2025, 12, 1)


def table(folder, name):
    """Rows with NaN as text, so that equal rows are equal."""
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return [{k: "NaN" if v != v else v for k, v in r.items()} for r in rows]


def distinct(rows, columns):
    return [dict(zip(columns, r)) for r in {tuple(r[c] for c in columns) for r in rows}]


def trip(pu, do, start, seconds=60, riders=1, vendor=1):
    """A made-up trip that starts so many seconds after the first midnight."""
    at = None if start is None else DAY + dt.timedelta(seconds=start)
    end = None if start is None else at + dt.timedelta(seconds=seconds)
    return (vendor, at, end, riders, 1.0, 5.0, 0.0, 5.0, 1, pu, do)


def stored(spark, rows):
    return spark.createDataFrame(rows, STORED_SCHEMA)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf001, odd_dir):
    return {"sf0.001": sf001, "odd": odd_dir}[request.param]


def brute_standby(trips):
    events = defaultdict(list)
    for t in distinct(trips, STORED_COLUMNS):
        a, b = t["pickup_datetime"], t["dropoff_datetime"]
        if a is None or b is None or a >= b:
            continue
        for zone, at, change in ((t["pu_location_id"], a, 1), (t["do_location_id"], b, -1)):
            if zone is not None:
                events[zone, at.date()].append((at, change))
    want = set()
    for (zone, date), own in events.items():
        short, worst, when = 0, 0, None
        for at, changes in itertools.groupby(sorted(own), key=lambda e: e[0]):
            short += sum(c for _, c in changes)
            if short > worst:
                worst, when = short, at
        pickups = sum(c == 1 for _, c in own)
        want.add((zone, date, pickups, len(own) - pickups, worst, when))
    return want


def test_taxis_on_standby_meet_every_pickup(spark, folder):
    got = fleet.standby_taxis_job(spark, folder).collect()
    assert {tuple(r) for r in got} == brute_standby(table(folder, "stored_trips")) and len(got) == len({r[:2] for r in got})


def test_a_taxi_leaves_in_the_instant_it_arrives(spark):
    rows = [trip(1, 2, 0), trip(2, 3, 60), trip(2, 3, 61), trip(2, None, 7200), trip(None, 1, 9000), trip(4, 4, 86_390)]
    got = {tuple(r)[:1] + tuple(r)[2:] for r in fleet.standby_taxis(stored(spark, rows)).where("service_date = '2025-12-01'").collect()}
    at = lambda s: DAY + dt.timedelta(seconds=s)
    assert got == {(1, 1, 1, 1, at(0)), (2, 3, 1, 2, at(7200)), (3, 0, 2, 0, None), (4, 1, 0, 1, at(86_390))}


def most_pairs(times, seconds):
    """The greatest number of pairs, by trying for each trip to leave it alone or to pair it."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    pairs = [1 + most_pairs(rest[:i] + rest[i + 1 :], seconds) for i, t in enumerate(rest) if t - first <= seconds]
    return max([most_pairs(rest, seconds), *pairs])


@pytest.mark.parametrize("starts", [[0, 200, 400, 600], [0, 200, 400], [0, 300, 601, 601, 601, 902], [86_000, 86_300, 86_399, 86_400, 86_700, 87_001], []])
def test_shared_rides_are_the_most_pairs(spark, starts):
    rows = [trip(1, 2, s, vendor=i) for i, s in enumerate(starts)]
    others = [trip(1, 2, 10, riders=3), trip(1, None, 10), trip(2, 1, 100), trip(2, 1, 100), trip(3, 3, None, vendor=1), trip(3, 3, None, vendor=2)]
    got = {tuple(r) for r in fleet.shared_rides(stored(spark, rows + others)).collect()}
    assert got == {(2, 1, 1, 0), (3, 3, 2, 0)} | ({(1, 2, len(starts), most_pairs(starts, 300))} if starts else set())


def test_shared_rides_of_stored_trips(spark, folder):
    routes = defaultdict(list)
    for t in distinct(table(folder, "stored_trips"), STORED_COLUMNS):
        if t["passenger_count"] in (1, 2) and t["pu_location_id"] is not None and t["do_location_id"] is not None:
            routes[t["pu_location_id"], t["do_location_id"]].append(t["pickup_datetime"])
    want = set()
    for route, times in routes.items():
        saved, waiting = 0, None
        for at in sorted(times):
            if waiting is not None and (at - waiting).total_seconds() <= 300:
                saved, waiting = saved + 1, None
            else:
                waiting = at
        want.add((*route, len(times), saved))
    assert {tuple(r) for r in fleet.shared_rides_job(spark, folder).collect()} == want


def cents(x):
    return None if x in (None, "NaN") or abs(x) == float("inf") else Decimal(str(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_settlement_sums_every_charge(spark, folder):
    sums, unexplained = defaultdict(lambda: [Decimal(0), Decimal(0), 0]), 0
    for r in distinct(table(folder, "yellow_trip_raw"), RAW_SCHEMA.fieldNames()):
        amounts = {c: cents(r[c]) for c in [*handover.CHARGES, "total_amount"]}
        total = amounts["total_amount"]
        amounts["unexplained"] = None if total is None else total - sum(amounts[c] or 0 for c in handover.CHARGES)
        unexplained += bool(amounts["unexplained"])
        for charge, x in amounts.items():
            own = sums[r["VendorID"], charge]
            own[0], own[1], own[2] = own[0] + max(x or 0, 0), own[1] + min(x or 0, 0), own[2] + (x is None)
    got = {(r.VendorID, r.charge): (r.collected, r.refunded, r.missing_records) for r in handover.settle_month_job(spark, folder).collect()}
    assert got == {k: (float(a), float(b), n) for k, (a, b, n) in sums.items()}
    assert spark.table(handover.UNEXPLAINED_TABLE).count() == unexplained > 0


def test_no_records_are_no_settlement(spark):
    assert handover.settlement(handover.explained_records(spark.createDataFrame([], RAW_SCHEMA))).collect() == []


def brute_release(trips, boroughs, least):
    whole = lambda x: None if x in (None, "NaN") else int(Decimal(str(x)).quantize(Decimal(1), ROUND_HALF_UP))
    left = []
    for t in distinct(trips, STORED_COLUMNS):
        hour, a, b = t["pickup_datetime"].replace(minute=0, second=0, microsecond=0), t["pu_location_id"], t["do_location_id"]
        left.append((hour, a, boroughs.get(a), b, boroughs.get(b), whole(t["trip_distance"]), whole(t["fare_amount"])))
    out = Counter()
    for level, hidden in enumerate([(), (3,), (1, 3), (1, 2, 3, 4)], 1):
        shown = lambda t: tuple(None if i in hidden else x for i, x in enumerate(t[:5]))
        alike = Counter(map(shown, left))
        out.update((level, *shown(t), *t[5:]) for t in left if alike[shown(t)] >= least)
        left = [t for t in left if alike[shown(t)] < least]
    return out


def test_released_trips_have_enough_alike(spark, folder):
    boroughs = {z["LocationID"]: z["Borough"] for z in table(folder, "taxi_zones")}
    got = Counter(tuple(r) for r in handover.release_trips_job(spark, folder).collect())
    assert got == brute_release(table(folder, "stored_trips"), boroughs, handover.LEAST_ALIKE)
    assert min(Counter(k[:6] for k in got.elements()).values(), default=5) >= 5


def test_each_level_of_release(spark):
    rows = [trip(*z, i, vendor=i) for i, z in enumerate([(1, 2), (1, 2), (1, 3), (1, 3), (1, 4), (2, 3), (2, None), (None, None), (2, 1)])] + [trip(1, 2, 3600)]
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, "B")], "LocationID int, Borough string")
    for least in (1, 2, 3, 4):
        got = handover.release_levels(stored(spark, rows), zones, least).where("level IS NOT NULL")
        names = ["vendor_id", *STORED_COLUMNS[1:]]
        want = brute_release([dict(zip(names, r)) for r in rows], {1: "A", 2: "A", 3: "B", 4: "B"}, least)
        order = ["level", "pickup_hour", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough", "miles", "dollars"]
        assert Counter(tuple(r) for r in got.select(*order).collect()) == want
