"""Service levels, volume shifts, status paths and shared staff against plain versions; all rows are made up."""

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction
from itertools import combinations

import pytest

from deskpulse.operators.service_levels import daily_sketches, range_quantiles
from deskpulse.operators.shared_staff import queues_sharing_staff
from deskpulse.operators.status_paths import frequent_status_paths, status_histories
from deskpulse.operators.volume_shifts import best_shifts, lasting_volume_shifts
from deskpulse.plans.publish import publish_table

NOON = datetime(2025, 3, 3, 17, tzinfo=timezone.utc)


def test_range_quantiles_stay_close_in_rank(spark):
    rng = random.Random(2)
    hours = [rng.expovariate(0.05) for _ in range(60_000)]
    rows = [("p", NOON + timedelta(days=i % 30), NOON + timedelta(days=i % 30, hours=h), "Resolved", "Email") for i, h in enumerate(hours)]
    rows += [("p", NOON, None, "Resolved", "Email"), ("p", NOON, NOON, "Open", "Email"), ("p", NOON, NOON + timedelta(hours=1), "Resolved", None)]
    tickets = spark.createDataFrame(rows, "project string, created_at timestamp, resolved_at timestamp, status string, channel string").repartition(6)
    sketches = daily_sketches(tickets, "p", date(2025, 3, 1), date(2025, 5, 1), "America/New_York", "Resolved")
    for start, end in ((date(2025, 3, 3), date(2025, 4, 2)), (date(2025, 3, 10), date(2025, 3, 17))):
        found = {r.channel: r for r in range_quantiles(sketches, start, end).collect()}
        own = sorted(h for i, h in enumerate(hours) if start <= date(2025, 3, 3) + timedelta(i % 30) < end)
        assert found["Email"].tickets == len(own)
        for value, rank in ((found["Email"].p50_hours, 0.5), (found["Email"].p90_hours, 0.9)):
            assert abs(sum(h <= value for h in own) / len(own) - rank) < 0.005
    assert (None in found) is False


def every_split(days: int, shortest: int):
    for n in range(days // shortest):
        for shifts in combinations(range(shortest, days - shortest + 1), n):
            edges = [0, *shifts, days]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                yield shifts


@pytest.mark.parametrize("seed", range(40))
def test_shifts_equal_exhaustive_search(seed):
    rng = random.Random(seed)
    counts = [rng.choice([0, 1, 1, 2]) + (3 * (i > 9) if seed % 3 else 0) - (2 * (i > 17) if seed % 2 else 0) for i in range(28)]
    weeks, shortest, price = 4, 4, Fraction(rng.choice([3, 10, 20]), 100)
    y = [count - Fraction(sum(counts[i % 7 :: 7]), weeks) for i, count in enumerate(counts)]

    def cost(shifts):
        runs = [y[a:b] for a, b in zip([0, *shifts], [*shifts, 28])]
        return sum(sum((v - sum(run) / len(run)) ** 2 for v in run) for run in runs) + len(shifts) * price * sum(v * v for v in y)

    assert best_shifts(counts, shortest, price) == min(every_split(28, shortest), key=lambda shifts: (cost(shifts), len(shifts), shifts))


def test_shift_rows(spark):
    rows = [("p", NOON + timedelta(days=day), channel) for day in range(70) for channel, n in (("Email", 3 if day < 35 else 8), ("Chat", 2), (None, day)) for _ in range(n)]
    tickets = spark.createDataFrame(rows, "project string, created_at timestamp, channel string")
    found = lasting_volume_shifts(tickets, "p", date(2025, 3, 3), date(2025, 5, 12), "America/New_York").collect()
    assert [tuple(r) for r in found] == [("Email", date(2025, 4, 7), 3.0, 8.0)]


def test_paths_equal_a_count_of_subsequences(spark):
    rng = random.Random(3)
    rows, histories = [], []
    for key in range(120):
        statuses = [rng.choice(["Open", "Waiting", "Resolved", "Open", None]) for _ in range(rng.randint(0, 6))]
        rows += [(1000 * key + i, str(key), NOON + timedelta(hours=i // 2), "status", s) for i, s in enumerate(statuses)]
        named = [s for s in statuses if s]
        histories.append([s for i, s in enumerate(named) if i == 0 or s != named[i - 1]])
    rows += [*rows[:50], (1, "0", NOON, "assignee", "ann"), (2, "unknown", NOON, "status", "Open")]
    rng.shuffle(rows)
    changes = spark.createDataFrame(rows, "change_id bigint, ticket_key string, changed_at timestamp, field string, to_value string")
    tickets = spark.createDataFrame([(str(key),) for key in range(120)], "ticket_key string")
    followed = Counter(path for h in histories for path in {tuple(h[i] for i in at) for n in range(2, len(h) + 1) for at in combinations(range(len(h)), n)})
    total = sum(bool(h) for h in histories)
    found = frequent_status_paths(status_histories(tickets, changes)).collect()
    assert {tuple(r.path): (r.tickets, r.share) for r in found} == {p: (n, n / total) for p, n in followed.items() if 20 * n >= total}
    assert frequent_status_paths(status_histories(tickets, changes.limit(0))).count() == 0


def test_groups_of_queues(spark, out_dir):
    """Queues 00 to 11 form a chain in which each shares most agents with the next; others stand alone."""
    calls = [(f"q{i:02d}", f"a{i + j}") for i in range(12) for j in range(5)] + [("solo", "z1"), ("solo", None), ("empty", None), (None, "a1"), ("other", "a1"), ("other", "z2"), ("other", "z3")]
    rows = [(NOON, *call) for call in calls * 2] + [(NOON + timedelta(days=40), "q05", "a1"), (NOON + timedelta(days=40), "q09", "a1")]
    feed = spark.createDataFrame(rows, "queued_at timestamp, queue_id string, agent_id string")
    found = queues_sharing_staff(feed, "America/New_York", lambda df, name: publish_table(df, name, out_dir)).collect()
    march = {r.queue_id: (r.group_id, r.group_queues, r.group_agents) for r in found if r.month == date(2025, 3, 1)}
    assert march == {f"q{i:02d}": ("q00", 12, 16) for i in range(12)} | {"solo": ("solo", 1, 1), "other": ("other", 1, 3)}
    assert {r.queue_id: r.group_id for r in found if r.month == date(2025, 4, 1)} == {"q05": "q05", "q09": "q05"}
