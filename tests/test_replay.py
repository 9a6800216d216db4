"""All scheduled runs of a history in one pass, on a few made-up records."""

import datetime as dt
import tempfile
from collections import Counter

from larder.plans.refresh import refresh
from larder.plans.replay import Replay
from larder.schemas import TABLES
from larder.store import Store
from tests.example import batch, courier, delivery, doc, event, order, restaurant, ts, user

START = "2024-01-01 00:00:00"


def history(spark):
    return batch(
        spark,
        user_docs=[user("u1"), user("late", "2024-01-25 00:00:00"), user("u1", "2024-01-22 00:00:00", login="new"), doc(START, _id="u2", name=None, login="x")]
        + [user("u2", "2024-01-23 00:00:00")],
        restaurant_docs=[
            restaurant("r1", "Dumplings", START, {"p1": 500, "p2": 100}),
            restaurant("r2", "Grill", START, {"p3": 3000}),
            # The same version again with another name: it comes too late to change anything.
            doc(START, "2024-01-21 00:00:00", _id="r1", name="Other", menu=[{"_id": "p1", "name": "Dish p1", "price": 500}]),
            restaurant("r2", "Grill and more", "2024-01-24 00:00:00", {"p3": 3500, "p4": -1}),
        ],
        courier_feed=[courier("c1", START, "Ada"), courier("c1", "2024-01-10 00:00:00", "Ada"), courier("c1", "2024-01-22 00:00:00", "Ada"), courier("c2", "2024-01-22 00:00:00", "Bo")],
        order_docs=[
            order("o1", "u1", "r1", "2024-01-10 12:00:00", "CLOSED"),
            order("o2", "late", "r1", "2024-01-11 12:00:00", "CLOSED"),
            order("o3", "u1", "r2", "2024-01-12 12:00:00", "CLOSED"),
            order("o4", "late", "r2", "2024-01-26 12:00:00", "CLOSED"),
            doc("2024-01-23 00:00:00", _id="o1", date="2024-01-10 12:00:00", final_status="CANCELLED", user={"id": "u1"}, restaurant={"id": "r1"}),
        ],
        bonus_outbox=[
            event(1, "o1", "2024-01-10 12:00:00", ("p1", 2, 500, 1000, 100, 45), ("p2", 1, 100, 100, 0, 5)),
            event(2, "o2", "2024-01-11 12:00:00", ("p1", 1, 500, 500, 0, 25)),
            event(3, "o3", "2024-01-12 12:00:00", ("p3", 2, 3000, 6000, 500, 275), ("p9", "two", 1, 1, 0, 0)),
            event(4, "o3", "2024-01-25 12:00:00", ("p3", 1, 3000, 3000, 0, 150)),
            event(5, "o4", "2024-01-13 12:00:00", ("p3", 1, 3500, 3500, 0, 150)),
        ],
        delivery_feed=[
            delivery("d1", "o1", "c1", "2024-01-10 12:40:00", 5, 50),
            delivery("d2", "o3", "c2", "2024-01-12 12:40:00", 5, 0),
            delivery("d3", "o3", "c1", "2024-01-12 12:50:00", 9, 0),
            delivery("d3", "o3", "c1", "2024-01-12 12:50:00", 4, 0, fetched="2024-01-23 00:00:00"),
        ],
    )


def test_one_pass_leaves_what_single_runs_leave(spark):
    rows, every = history(spark), dt.timedelta(days=20)
    single, whole = (Store(spark, tempfile.mkdtemp(prefix="store-")) for _ in range(2))
    refresh(single, rows.arrived(None, ts(START) + every), dt.date(2024, 1, 22))
    refresh(single, rows.arrived(ts(START) + every, None), dt.date(2024, 2, 11))
    Replay(whole, rows, ts(START), every, 2).run()
    for table in TABLES:
        assert Counter(whole.read_folders(table).collect()) == Counter(single.read_folders(table).collect()), table
        assert Counter(whole.read(table).collect()) == Counter(single.read(table).collect()), table
    assert whole.cursors().collect() == single.cursors().collect()
    assert whole._kept["positions"] == single._kept["positions"]


def test_work_does_not_grow_with_the_number_of_runs(spark):
    rows, context, jobs = history(spark), spark.sparkContext, {}
    for runs in (1, 26):
        context.setJobGroup(f"replay-{runs}", "one replay")
        Replay(Store(spark, tempfile.mkdtemp(prefix="store-")), rows, ts(START), dt.timedelta(days=26 // runs), runs).run()
        jobs[runs] = len(context.statusTracker().getJobIdsForGroup(f"replay-{runs}"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[26] < 2 * jobs[1]
