"""Views that follow the stream equal a plain count over all events, however these arrive.

All events below are made up for the tests.
"""

import datetime as dt
import json
import random

import pytest

from shopstream.streaming import daily_views, ingest, live
from tests.messages import event, messages_df

START = dt.datetime(2025, 2, 3, 22, 0)
KINDS = ["page_view", "add_to_cart", "order_placed"]


def deliveries(seed, n=70):
    """Events of three users around two midnights; some arrive again, changed, in a later batch."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        eid = f"e{pick.randint(0, n)}"
        rows.append((pick.choice(KINDS), eid, pick.choice(["u1", "u1", "u2", ""]),
                     START + dt.timedelta(minutes=10 * pick.randint(0, 170)), pick.choice(["A", "B", None])))
    return rows


def payload(kind, eid, user, at, product):
    if kind == "page_view":
        return event(kind, eid, user, at.isoformat(), product)
    if kind == "add_to_cart":
        return event(kind, eid, user, at.isoformat(), product, 1, 2.0)
    return event(kind, eid, user, at.isoformat(), product, 1, 2.0, f"o-{eid}", 2.0, "success")


def expected_sessions(events):
    latest, found = max(at for _, _, _, at, _ in events), []
    for user in {e[2] for e in events}:
        for kind, _, _, at, _ in sorted((e for e in events if e[2] == user), key=lambda e: e[3]):
            if not found or found[-1][0] != user or at - found[-1][2] > dt.timedelta(minutes=30):
                found.append([user, at, at, 0, 0, 0, 0])
            found[-1][2] = at
            found[-1][3] += 1
            found[-1][4 + KINDS.index(kind)] += 1
    return sorted((*s, latest - s[2] <= dt.timedelta(minutes=30)) for s in found)


def expected_answers(events):
    found = []
    for kind, eid, user, at, product in events:
        if kind != "add_to_cart":
            continue
        orders = [(o[3], o[1]) for o in events if o[0] == "order_placed" and o[2] == user and o[4] == product
                  and product and at <= o[3] <= at + dt.timedelta(hours=1)]
        when, order = min(orders, default=(None, None))
        found.append((eid, user, product, at, order, (when - at).total_seconds() if when else None))
    return sorted(found, key=repr)


@pytest.mark.parametrize("seed, cuts", [(1, [25, 45]), (2, [])])
def test_views_equal_a_plain_count(spark, workdir, seed, cuts):
    rows, landing, bronze = deliveries(seed), f"{workdir}/landing", f"{workdir}/bronze"
    for begin, end in zip([0, *cuts], [*cuts, len(rows)]):
        messages_df(spark, [payload(*r) for r in rows[begin:end]], begin).coalesce(1).write.mode("append").parquet(landing)
        ingest.run_bronze_ingest(spark, landing, bronze)
        daily_views.run_live_sessions(spark, bronze, f"{workdir}/sessions")
        daily_views.run_cart_answers(spark, bronze, f"{workdir}/carts")
        last = list({r[1]: r for r in rows[:end]}.values())
        found = daily_views.read_live_sessions(spark, f"{workdir}/sessions").collect()
        assert sorted(map(tuple, found)) == expected_sessions(last)
        answers = daily_views.read_cart_answers(spark, f"{workdir}/carts")
        assert sorted(map(tuple, answers.collect()), key=repr) == expected_answers(last)
    now = START + dt.timedelta(hours=30)
    reminders = {r["event_id"] for r in daily_views.carts_to_remind(answers, now).collect()}
    assert reminders == {a[0] for a in expected_answers(last) if not a[4] and dt.timedelta(hours=1) < now - a[3] <= dt.timedelta(hours=24)}


def test_nothing_streamed_yet(spark, workdir):
    assert daily_views.read_live_sessions(spark, workdir).collect() == []
    assert daily_views.read_cart_answers(spark, workdir).collect() == []


def test_copies_within_a_batch_are_compared_once(spark, workdir, monkeypatch):
    """They reach the merge as they are, which picks the survivor together with the stored copy."""
    rows = [payload("add_to_cart", "e1", "u1", START, "A"), payload("add_to_cart", "e1", "u1", START, "B"), "{broken"]
    messages_df(spark, rows).write.parquet(f"{workdir}/landing")
    ingest.run_bronze_ingest(spark, f"{workdir}/landing", f"{workdir}/bronze")
    seen, upsert = [], live.upsert_days

    def watched(path, updates, *settings):
        seen.append(updates.count())
        return upsert(path, updates, *settings)

    monkeypatch.setattr(live, "upsert_days", watched)
    daily_views.run_cart_answers(spark, f"{workdir}/bronze", f"{workdir}/carts")
    assert seen == [2]
    stored = daily_views.read_cart_answers(spark, f"{workdir}/carts").collect()
    assert [r["product_id"] for r in stored] == [json.loads(rows[1])["product_id"]]
