"""Reports on small rows, each expected row written out or computed by plain Python."""

import datetime as dt
import json
import random
from decimal import Decimal as D

from larder.plans import analytics, loyalty
from larder.plans.history import menu_changes
from larder.plans.lookback import read_in_daily_runs
from larder.plans.reports import line_outcomes, settlement_trend
from tests import example as ex

RANKS = [(1, "Starter", 0, 100), (2, "Gold ", 0, 500), (3, "Also gold", 0, 500)]


def outbox(spark, rows):
    return spark.createDataFrame(rows, ex.SCHEMAS["bonus_outbox"])


def told(id, at, kind, **body):
    return (id, ex.ts(at), kind, json.dumps(body))


def test_ranks_cover_every_user_and_month(spark):
    events = [
        ex.event(1, "o1", "2024-01-10 00:00:00", user_id=1, payment_sum=600),
        ex.event(2, "o1", "2024-01-12 00:00:00", user_id=1, payment_sum=100),  # sent again: only this one counts
        ex.event(3, "o2", "2024-03-01 00:00:00", user_id=1, payment_sum=399.995),
        ex.event(4, None, "2024-02-01 00:00:00", user_id=9, payment_sum="70"),
        (5, ex.ts("2024-05-01 00:00:00"), "bonus_transaction", "{"),
    ]
    ranks = spark.createDataFrame([(i, n, D(p), D(m)) for i, n, p, m in RANKS], ex.SCHEMAS["bonus_ranks"])
    users = spark.createDataFrame([(1, "u1"), (2, "u2")], ex.SCHEMAS["bonus_users"])
    got = {tuple(r) for r in loyalty.rank_by_month(outbox(spark, events), users, ranks).collect()}
    assert got == {(1, 2024, 1, D(100), 1, "Starter"), (1, 2024, 2, D(100), 1, "Starter"), (1, 2024, 3, D(500), 2, "Gold ")} | {(2, 2024, m, D(0), None, None) for m in (1, 2, 3)}
    assert loyalty.rank_by_month(outbox(spark, []), users, ranks).count() == 0


def test_balances_follow_resent_orders_from_their_moment_on(spark):
    def line(grant, spent):
        return ("p1", 1, 1, 1, spent, grant)

    r = random.Random(4)
    sent = []
    for i in range(150):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(days=r.randrange(90))
        sent.append((i, at, r.choice([1, 1, 1, 2, None]), r.choice([None, "a", "b", "c", "d"]), r.randrange(50), r.randrange(20)))
    rows = [ex.event(i, order, str(at), line(grant, spent), user_id=user) for i, at, user, order, grant, spent in sent]
    asked = [(1000 + k, dt.datetime(2023, 12, 31) + dt.timedelta(days=4 * k), r.choice([1, 2, 3])) for k in range(25)]
    rows += [told(i, str(at), "user_balance", user_id=user, balance=10.005) for i, at, user in asked]
    rows += [told(2000, "2024-01-01 00:00:00", "user_balance", user_id="1", balance=1), told(2001, "2023-01-01 00:00:00", "user_balance", user_id=1, balance="1")]
    want = {(2001, None, D(0), None)}
    for i, at, user in asked:
        latest = {}
        for e in sorted((e for e in sent if e[1] <= at), key=lambda e: (e[1], e[0])):
            latest[e[3] or e[0]] = e
        total = D(sum(e[4] - e[5] for e in latest.values() if e[2] == user))
        want.add((i, D("10.01"), total, D("10.01") - total))
    got = loyalty.balances_against_transactions(outbox(spark, rows)).collect()
    assert {(g.id, g.reported, g.computed, g.difference) for g in got} == want and len(got) == len(want)


def test_rank_events_with_another_name(spark):
    at = "2024-01-01 00:00:00"
    rows = [told(1, at, "user_rank", user_id=1, rank_id=2, rank_name="Gold "), told(2, at, "user_rank", user_id=1, rank_id=2, rank_name="Gold"), told(3, at, "user_rank", rank_id="2", rank_name="Gold ")]
    rows += [told(4, at, "user_rank", user_id=1, rank_id=8), (5, ex.ts(at), "user_rank", "{"), (6, ex.ts(at), "user_rank", "[1]")]
    ranks = spark.createDataFrame([(i, n, D(p), D(m)) for i, n, p, m in RANKS], ex.SCHEMAS["bonus_ranks"])
    got = {(r.id, r.user_id, r.rank_id, r.rank_name, r.expected_name) for r in loyalty.misnamed_ranks(outbox(spark, rows), ranks).collect()}
    assert got == {(2, 1, 2, "Gold", "Gold "), (3, None, None, "Gold ", None), (4, 1, 8, None, None)}


def test_menu_changes(spark):
    menus = [{"a": 1, "b": 2}, {"a": "1,5", "c": 3}, {"a": 1, "b": 2.5, "c": -3}, None, {"a": 1.5, "c": 4}, {}]
    docs = [ex.restaurant("r", "Grill", f"2024-01-0{k + 1} 00:00:00", menu) if menu is not None else ex.doc(f"2024-01-0{k + 1} 00:00:00", _id="r", name="Grill") for k, menu in enumerate(menus)]
    rows = menu_changes(spark.createDataFrame(docs + docs[:1], ex.DOC)).collect()
    got = {(r.update_ts.day, r.product_id, r.change, r.old_price, r.new_price) for r in rows}
    assert len(rows) == len(got) and {r.product_name for r in rows} == {"Dish a", "Dish b", "Dish c"}
    assert got == {
        (2, "b", "dropped", D(2), None), (2, "c", "added", None, D(3)), (3, "b", "added", None, D("2.5")), (5, "a", "repriced", D(1), D("1.5")),
        (5, "b", "dropped", D("2.5"), None), (5, "c", "repriced", D(3), D(4)), (6, "a", "dropped", D("1.5"), None), (6, "c", "dropped", D(4), None),
    }


def test_daily_runs_read_what_a_run_after_run_simulation_reads(spark):
    r, rows, at = random.Random(6), [], dt.datetime(2024, 1, 1)
    for i in range(300):
        at += dt.timedelta(hours=r.randrange(12))
        rows.append((i, at - dt.timedelta(hours=r.choice([0, 0, 0, 20, 60, 75, 100, 300])), "user_rank", "{}"))
    arrival, latest = {}, dt.datetime.min
    for i, event_ts, *_ in rows:
        latest = max(latest, event_ts)
        arrival[i] = latest.date()
    want, cursor = {}, None
    for day in sorted(set(arrival.values())):
        read = [(i, t) for i, t, *_ in rows if arrival[i] <= day and (cursor is None or t > cursor - dt.timedelta(days=3))]
        for i, _ in read:
            want.setdefault(i, day)
        cursor = max([t for _, t in read] + ([cursor] if cursor else []))
    got = {e.id: e.run_date for e in read_in_daily_runs(outbox(spark, rows)).collect()}
    assert got == want and len(want) < len(rows)


def test_trend_fills_days_and_sums_calendar_weeks(spark):
    days = [("r1", "Grill", "2024-01-01", 2, 10), ("r1", "Grill", "2024-01-07", 1, 5), ("r2", "Bar", "2024-01-09", 1, 1)]
    schema = "restaurant_id string, restaurant_name string, settlement_date date, orders_count int, restaurant_reward_sum decimal(14,2)"
    report = spark.createDataFrame([(i, n, dt.date.fromisoformat(d), c, D(m)) for i, n, d, c, m in days], schema)
    got = {(r.restaurant_id, r.settlement_date.day): tuple(r)[2:] for r in settlement_trend(report).collect()}
    zero, ten, five, all_ = (0, D(0)), (2, D(10)), (1, D(5)), (3, D(15))
    want = {1: ten + ten, **{d: zero + ten for d in range(2, 7)}, 7: five + all_, 8: zero + five, 9: zero + five}
    assert got == {**{("r1", d): v for d, v in want.items()}, ("r2", 9): (1, D(1), 1, D(1))}


def test_every_line_has_one_outcome(spark):
    at = ex.ts("2024-01-10 00:00:00")
    lines = [(k, at, 0, p, o, D(k), reason) for k, (p, o, reason) in enumerate([("p", "closed", "bad"), ("x", "closed", None), ("p", "none", None), ("p", "closed", None), ("p", "closed", None), ("p", "open", None), ("p", "day", None), (None, None, None)], 1)]
    lines = spark.createDataFrame(lines, "id long, event_ts timestamp_ntz, idx int, product_id string, order_key string, amount decimal(14,2), reason string")
    orders = [("closed", "Closed", "r1", at), ("open", "OPEN", "r1", at), ("day", "CLOSED", "r2", at)]
    orders = spark.createDataFrame(orders, "order_key string, order_status string, restaurant_id string, order_ts timestamp_ntz")
    refused = spark.createDataFrame([("r2", at.date())], "restaurant_id string, settlement_date date")
    got = {r.outcome: (r.lines, r.amount) for r in line_outcomes(lines, spark.createDataFrame([("p",)], "product_id string"), orders, refused).collect()}
    assert got == {"rejected": (1, 1), "missed": (3, 13), "replaced": (1, 4), "settled": (1, 5), "not_closed": (1, 6), "refused": (1, 7)}


def test_cohorts_count_each_customer_once_a_month(spark):
    orders = [
        ("u1", "2023-12-31 23:59:59", "CLOSED"),
        ("u1", "2024-02-01 00:00:00", "closed"),
        ("u1", "2024-02-29 10:00:00", "CLOSED"),
        ("u2", "2023-12-01 00:00:00", "CLOSED"),
        ("u3", "2023-12-05 00:00:00", "CANCELLED"),  # doesn't count, so this customer starts in January
        ("u3", "2024-01-05 00:00:00", "CLOSED"),
        ("u3", "2024-01-06 00:00:00", "CLOSED "),
        ("u4", "soon", "CLOSED"),
        (None, "2024-01-05 00:00:00", "CLOSED"),
    ]
    rows = [(f"o{k}", json.dumps({"user": {"id": u}, "date": at, "final_status": s}), ex.ts("2024-03-01 00:00:00")) for k, (u, at, s) in enumerate(orders)]
    staged = spark.createDataFrame(rows, "object_id string, object_value string, update_ts timestamp_ntz")
    got = {tuple(r) for r in analytics.customer_cohort_retention(staged).collect()}
    assert got == {(2023, 12, 0, 2, 2, 2, 1.0), (2023, 12, 2, 2, 1, 2, 0.5), (2024, 1, 0, 1, 1, 1, 1.0)}
    assert analytics.customer_cohort_retention(staged.limit(0)).count() == 0
