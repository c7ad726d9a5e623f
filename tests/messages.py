"""Hand-built shop messages for tests.

All ids, names and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from shopstream.schemas import ENVELOPE

BASE = dt.datetime(2024, 1, 5, 0, 0, 0)

PRODUCTS = {
    "A": ("A", "Lamp", "Home"),
    "A2": ("A", "Lamp v2", "Home"),
    "B": ("B", "Kettle", "Kitchen"),
    "C": ("C", "Mug", "Kitchen"),
}


def event(etype, eid, user, time, product=None, qty=None, price=None, order=None, total=None,
          status=None, payment="credit_card"):
    payload = {"event_type": etype, "event_id": eid, "user_id": user,
               "timestamp": None if time is None else time}
    if product:
        pid, name, cat = PRODUCTS[product]
        payload.update(product_id=pid, product_name=name, category=cat)
    if etype == "page_view":
        payload["session_id"] = f"s-{eid}"
    if qty is not None or price is not None:
        payload.update(quantity=qty, price=price)
    if etype == "order_placed":
        payload.update(order_id=order, total_amount=total, payment_method=payment, status=status)
    return json.dumps(payload)


# (offset, payload) in partition 0; broker time rises with the offset.
GOLDEN = [
    event("page_view", "e1", "u1", "2024-01-01T10:00:00", "A"),
    event("page_view", "e2", "u1", "2024-01-01T10:01:00.123456", "A"),
    event("page_view", "e3", "u2", "2024-01-01T23:59:59.999999", "B"),
    event("add_to_cart", "e4", "u1", "2024-01-01T10:02:00", "A", 3, 19.99),
    event("order_placed", "e5", "u1", "2024-01-01T10:03:00", "A", 3, 19.99, "o1", 59.97, "success"),
    event("order_placed", "e6", "u2", "2024-01-02T00:00:00", "B", 1, 40.00, "o2", 40.00, "failed"),
    event("page_view", "e7", "u3", "2024-01-02T09:00:00", "A2"),
    event("order_placed", "e8", "u3", "2024-01-02T09:05:00", "A", 1, 19.99, "o3", 19.99, None),
    event("order_placed", "e9", "u1", "2024-01-03T08:00:00", "C", 2, 5.00, "o4", 10.00, "success"),
    event("page_view", "e1", "u1", "2024-01-01T10:00:00", "A"),
    event("add_to_cart", "e4", "u1", "2024-01-01T10:02:00", "A", 2, 19.99),
    event("page_view", None, "u1", "2024-01-01T11:00:00", "A"),
    event("page_view", "e10", None, "2024-01-01T11:00:00", "A"),
    event("page_view", "e11", "u1", "bad", "A"),
    "{broken",
    event("add_to_cart", "e12", "u2", "2024-01-01T12:00:00", "B", 1, None),
    event("order_placed", "e13", "u2", "2024-01-01T12:05:00", "B", 1, 40.00, "o5", None, "success"),
    event("signup", "e14", "u4", "2024-01-01T13:00:00"),
    event(None, "e15", "u4", "2024-01-01T13:01:00", "A"),
]


def envelope_rows(payloads, start_offset=0, partition=0, base=BASE):
    rows = []
    for i, p in enumerate(payloads):
        off = start_offset + i
        value = None if p is None else p.encode("utf-8")
        rows.append((None, value, "shop_events", partition, off, base + dt.timedelta(seconds=off), 0))
    return rows


def messages_df(spark, payloads, start_offset=0, partition=0):
    return spark.createDataFrame(envelope_rows(payloads, start_offset, partition), ENVELOPE)
