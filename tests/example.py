"""A small made-up warehouse: two restaurants, two couriers and five orders, then a second delivery of changes."""

from __future__ import annotations

import datetime as dt
import json

from larder.plans.refresh import Batch

DOC = "object_id string, update_ts timestamp_ntz, payload string, exported_at timestamp_ntz"
SCHEMAS = {
    "bonus_outbox": "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    "bonus_ranks": "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
    "bonus_users": "id bigint, order_user_id string",
    "user_docs": DOC,
    "restaurant_docs": DOC,
    "order_docs": DOC,
    "courier_feed": "fetched_at timestamp_ntz, page_offset int, item string",
    "delivery_feed": "fetched_at timestamp_ntz, request_from string, page_offset int, item string",
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def batch(spark, **rows) -> Batch:
    return Batch(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()})


def doc(at: str, exported: str | None = None, **body) -> tuple:
    return (body["_id"], ts(at), json.dumps({**body, "update_ts": at}), ts(exported or at))


def user(id: str, at: str = "2024-01-01 00:00:00", login: str | None = None, **more) -> tuple:
    return doc(at, _id=id, name=f"Name of {id}", login=login or f"login-{id}", **more)


def restaurant(id: str, name: str, at: str, menu: dict) -> tuple:
    return doc(at, _id=id, name=name, menu=[{"_id": p, "name": f"Dish {p}", "price": price} for p, price in menu.items()])


def order(id: str, user: str, restaurant: str, date: str, status: str) -> tuple:
    return doc(date, _id=id, date=date, final_status=status, user={"id": user}, restaurant={"id": restaurant})


def event(id: int, order: str, at: str, *lines, **more) -> tuple:
    names = ("product_id", "quantity", "price", "product_cost", "bonus_payment", "bonus_grant")
    return (id, ts(at), "bonus_transaction", json.dumps({"order_id": order, **more, "product_payments": [dict(zip(names, line)) for line in lines]}))


def courier(id: str, at: str, name: str) -> tuple:
    return (ts(at), 0, json.dumps({"_id": id, "name": name}))


def delivery(id: str, order: str, courier: str, at: str, rate, tip, fetched: str | None = None) -> tuple:
    item = {"delivery_id": id, "order_id": order, "courier_id": courier, "delivery_ts": at, "rate": rate, "tip_sum": tip, "address": f"Street {id}"}
    return (ts(fetched or at), "2024-01-01 00:00:00", 0, json.dumps(item))


def first_batch(spark) -> Batch:
    start = "2024-01-01 00:00:00"
    return batch(
        spark,
        user_docs=[user("u1"), user("u2")],
        restaurant_docs=[restaurant("r1", "Dumplings", start, {"p1": 500.00, "p2": 100.10}), restaurant("r2", "Grill", start, {"p3": 3000.00})],
        courier_feed=[courier("c1", start, "Ada"), courier("c2", start, "Bo")],
        order_docs=[
            order("o1", "u1", "r1", "2024-01-10 12:00:00", "CLOSED"),
            order("o2", "u2", "r1", "2024-01-10 18:30:00", "closed"),
            order("o3", "u1", "r2", "2024-01-31 23:50:00", "CLOSED"),
            order("o4", "u2", "r2", "2024-01-15 09:00:00", "CANCELLED"),
            order("o5", "u2", "r2", "2024-02-01 00:00:00", "CLOSED"),
        ],
        bonus_outbox=[
            event(1, "o1", "2024-01-10 12:00:00", ("p1", 2, 500, 1000, 100, 45), ("p2", 1, 100.10, 100.10, 0, 5)),
            event(2, "o2", "2024-01-10 18:30:00", ("p1", 1, 500, 500, 0, 25)),
            event(3, "o3", "2024-01-31 23:50:00", ("p3", 2, 3000, 6000, 500, 275)),
            event(4, "o5", "2024-02-01 00:00:00", ("p3", 1, 3000, 3000, 0, 150)),
        ],
        delivery_feed=[
            delivery("d1", "o1", "c1", "2024-01-10 12:40:00", 5, 50),
            delivery("d2", "o2", "c1", "2024-01-10 19:00:00", 3, 0),
            delivery("d3", "o3", "c2", "2024-02-01 00:20:00.5", 5, 200),
            delivery("d4", "o4", "c2", "2024-01-15 09:30:00", 4, 10),
            delivery("d5", "o5", "c2", "2024-02-01 00:45:00", 1, 0),
        ],
    )
