"""Streams over invented visits that arrive late, with a restart between landings."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from mensa.streaming.meal_sessions import current_sessions, meals_by_venue_day, start_meal_session_stream
from mensa.streaming.slot_traffic import current_windows, finished_windows, mark_late, start_slot_traffic_stream

ROWS = (
    "account_id string, merchant_id string, ts timestamp_ntz, date date, amount decimal(18,2), venue int, "
    "received_at timestamp_ntz"
)


def _row(account, ts, venue, received):
    ts = dt.datetime.fromisoformat(ts)
    return account, "000001", ts, ts.date(), Decimal("1.50"), venue, dt.datetime.fromisoformat(received)


def _run(spark, scratch, landings, start):
    for i, rows in enumerate(landings):
        spark.createDataFrame(rows, ROWS).write.parquet(f"{scratch}/landing/{i}")
        start(spark.readStream.schema(ROWS).parquet(f"{scratch}/landing/*")).awaitTermination()


def test_a_visit_weeks_late_joins_its_session(spark, scratch):
    first = [
        _row("a", "2031-10-01 11:50:00", 1, "2031-10-01 11:50:01"),
        _row("a", "2031-10-01 12:40:00", 2, "2031-10-01 12:40:01"),
        _row("b", "2031-10-20 12:00:00", 2, "2031-10-20 12:00:01"),
        _row("b", "2031-10-20 12:30:01", 2, "2031-10-20 12:30:02"),
    ]
    late = [_row("a", "2031-10-01 12:15:00", 3, "2031-10-25 08:00:00")]
    _run(spark, scratch, [first, late], lambda rows: start_meal_session_stream(rows, f"{scratch}/s", f"{scratch}/c"))
    got = sorted(map(tuple, meals_by_venue_day(current_sessions(spark, f"{scratch}/s")).collect()))
    assert got == [
        (1, dt.date(2031, 10, 1), 1, 3, Decimal("4.50")),
        (2, dt.date(2031, 10, 20), 2, 2, Decimal("3.00")),
    ]


def test_a_session_goes_on_over_the_end_of_a_week(spark, scratch):
    visits = [  # 5 October 2031 is a Sunday
        _row("a", "2031-10-05 23:20:00", 1, "2031-10-05 23:20:01"),
        _row("a", "2031-10-05 23:45:00", 2, "2031-10-05 23:45:01"),
        _row("a", "2031-10-06 00:15:00", 3, "2031-10-06 00:15:01"),
        _row("a", "2031-10-06 00:45:01", 4, "2031-10-06 00:45:02"),
    ]
    _run(spark, scratch, [visits[::2], visits[1::2]], lambda rows: start_meal_session_stream(rows, f"{scratch}/s", f"{scratch}/c"))
    parts = spark.read.parquet(f"{scratch}/s/batch=*")
    weeks = parts.selectExpr("date_trunc('week', session_start) = date_trunc('week', session_end) one")
    assert weeks.where("NOT one").count() == 0
    got = sorted((r.session_start.isoformat(" "), r.venue, r.visits) for r in current_sessions(spark, f"{scratch}/s").collect())
    assert got == [("2031-10-05 23:20:00", 1, 3), ("2031-10-06 00:45:01", 4, 1)]


def test_each_row_is_late_or_not_by_what_came_before_it(spark, scratch):
    first = [
        _row("a", "2031-10-01 12:00:00", 1, "2031-10-01 12:00:01"),
        _row("a", "2031-10-10 12:00:00", 1, "2031-10-10 12:00:01"),
        _row("a", "2031-10-06 12:00:00", 1, "2031-10-10 12:00:02"),  # exactly four days: counts
        _row("a", "2031-10-06 11:59:59", 1, "2031-10-10 12:00:03"),  # late, in the same batch
    ]
    second = [
        _row("a", "2031-10-06 11:50:00", 1, "2031-10-11 00:00:00"),  # late, after a restart
        _row("a", "2031-10-10 12:09:59", 1, "2031-10-12 00:00:00"),
    ]
    _run(spark, scratch, [first, second], lambda rows: start_slot_traffic_stream(rows, f"{scratch}/t", f"{scratch}/c"))
    got = sorted((r.window_start.isoformat(" "), r.n) for r in current_windows(spark, f"{scratch}/t").collect())
    assert got == [("2031-10-01 12:00:00", 1), ("2031-10-06 12:00:00", 1), ("2031-10-10 12:00:00", 2)]
    assert [r.window_start.day for r in finished_windows(spark, f"{scratch}/t").collect()] == [1]


def test_merged_batches_give_the_same_sessions_and_are_not_read_again(spark, scratch):
    draw = random.Random(4)
    start = dt.datetime(2031, 10, 1, 8)
    visits = [
        _row(draw.choice("ab"), str(start + dt.timedelta(minutes=draw.randrange(3000))), draw.randint(1, 3), "2031-10-09 00:00:00")
        for _ in range(120)
    ]
    landings = [visits[i::5] for i in range(5)]
    for name, every in ("rarely", 60), ("often", 2):
        _run(spark, f"{scratch}/{name}", landings,
             lambda rows: start_meal_session_stream(rows, f"{scratch}/{name}/s", f"{scratch}/{name}/c", merge_every=every))
    rarely, often = (current_sessions(spark, f"{scratch}/{name}/s") for name in ("rarely", "often"))
    assert sorted(map(tuple, often.collect())) == sorted(map(tuple, rarely.collect()))
    assert often.agg({"visits": "sum"}).first()[0] == 120
    whole, times = 0, {a: sorted(v[2] for v in visits if v[0] == a) for a in "ab"}
    for own in times.values():
        whole += 1 + sum(b - a > dt.timedelta(minutes=30) for a, b in zip(own, own[1:]))
    assert often.count() == whole
    # What a merged batch holds no longer matters.
    spark.read.parquet(f"{scratch}/often/s/batch=4").write.mode("overwrite").parquet(f"{scratch}/often/s/batch=0")
    assert current_sessions(spark, f"{scratch}/often/s").agg({"visits": "sum"}).first()[0] == 120


def test_lateness_equals_a_walk_through_the_rows(spark):
    draw = random.Random(8)
    received = dt.datetime(2031, 10, 20)
    rows = []
    for _ in range(400):
        received += dt.timedelta(microseconds=draw.choice([0, 0, 5, 300_000, 40_000_000]))
        rows.append(_row("a", str(dt.datetime(2031, 10, 1) + dt.timedelta(hours=draw.randrange(240))), 1, str(received)))
    newest = dt.datetime(2031, 10, 5)
    late, top, i = 0, newest, 0
    while i < len(rows):
        same = [r[2] for r in rows if r[6] == rows[i][6]]
        late += sum(ts < top - dt.timedelta(days=4) for ts in same)
        top, i = max(top, *same), i + len(same)
    got = mark_late(spark.createDataFrame(rows, ROWS), newest)
    assert got.count() == 400 and got.where("late").count() == late > 0
    assert got.columns == [*spark.createDataFrame([], ROWS).columns, "late"]
