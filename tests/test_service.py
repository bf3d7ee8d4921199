"""Open chats and reply times on small made-up chats, against plain versions and reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from conftest import assert_same_bag, duck
from orderlake.operators import percentiles, service
from orderlake.plans import service as jobs

ORDERS = "order_id long, city_code string, creation_time timestamp_ntz"
MESSAGES = "order_id long, from_id long, customer_id long, courier_id long, message_sent_time timestamp_ntz"
MIDNIGHT = dt.datetime(2023, 1, 2)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job, sql", [(jobs.peak_open_chats_job, jobs.PEAK_OPEN_CHATS_SQL), (jobs.courier_response_times_job, jobs.COURIER_RESPONSE_TIMES_SQL)])
def test_jobs_match_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same_bag(job(spark, source), duck(source).execute(sql).fetchall())


def made_up_chats(spark, seed):
    """Chats of customer 1 and courier 2 around midnight, some messages repeated or at equal times."""
    rng = random.Random(seed)
    rows = []
    for order in range(12):
        for _ in range(rng.randint(1, 12)):
            rows.append((order, rng.choice([1, 1, 2, 2, 3]), 1, 2, MIDNIGHT + dt.timedelta(minutes=rng.randint(-300, 300), microseconds=rng.choice([0, 0, 7]))))
    rows += rng.sample(rows, 5) + [(None, 1, 1, 2, MIDNIGHT), (1, 1, 1, 2, None), (99, 1, 1, 2, MIDNIGHT)]
    orders = [(o, rng.choice(["A", "B", None]), MIDNIGHT) for o in range(12)] + [(0, "A", MIDNIGHT), (0, "A", MIDNIGHT), (3, "B", None), (None, "A", None)]
    return spark.createDataFrame(orders, ORDERS), spark.createDataFrame(rows, MESSAGES), orders, rows


def cities_of(orders):
    found = defaultdict(set)
    for order, city, _ in orders:
        if order is not None:
            found[order].add(city)
    return found


@pytest.mark.parametrize("seed", range(3))
def test_peak_equals_counting_every_instant(spark, seed):
    orders, messages, order_rows, rows = made_up_chats(spark, seed)
    chats = defaultdict(list)
    for order, _, _, _, time in rows:
        if order is not None and time is not None:
            chats[order].append(time)
    open_on = defaultdict(list)
    for order, times in chats.items():
        sessions = []
        for time in sorted(times):
            if sessions and time - sessions[-1][1] <= dt.timedelta(minutes=30):
                sessions[-1][1] = time
            else:
                sessions.append([time, time])
        for city in cities_of(order_rows)[order]:
            for start, end in sessions:
                for day in {start.date(), end.date()}:
                    open_on[city, day].append((max(start, dt.datetime.combine(day, dt.time())), end))
    want = []
    for (city, day), spans in open_on.items():
        most, when = min((-sum(a <= at <= b for a, b in spans), at) for at, _ in spans)
        want.append((city, day, len(spans), -most, when))
    assert_same_bag(service.peak_open_chats(orders, messages), want)


@pytest.mark.parametrize("seed", range(3))
def test_response_times_equal_reading_each_chat(spark, seed):
    orders, messages, order_rows, rows = made_up_chats(spark, seed)
    waits = defaultdict(list)
    for order in range(12):
        since = None
        for time, courier in sorted((r[4], r[1] == 2) for r in rows if r[0] == order and r[4] and r[1] != 3):
            if courier and since:
                for city in cities_of(order_rows)[order]:
                    waits[city, since.hour].append(int((time.replace(microsecond=0) - since.replace(microsecond=0)).total_seconds()))
            since = None if courier else since or time
    rank = lambda values, share: sorted(values)[math.ceil(len(values) * share) - 1]
    assert_same_bag(service.courier_response_times(orders, messages), [(c, h, len(w), rank(w, 0.5), rank(w, 0.9)) for (c, h), w in waits.items()])


def test_percentiles_across_value_ranges(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", None]), rng.choice([-5, 3, rng.randint(-20_000, 20_000), None])) for _ in range(500)]
    got = percentiles.exact_percentiles(spark.createDataFrame(rows, "k string, v int"), ["k"], "v", {"p1": 1, "p50": 50, "p100": 100})
    groups = {k: sorted(v for g, v in rows if g == k and v is not None) for k in ("x", None)}
    assert_same_bag(got, [(k, len(v), *[v[math.ceil(len(v) * p / 100) - 1] for p in (1, 50, 100)]) for k, v in groups.items()])
