"""Rare orders and waiting times of events against brute force, on random events made up for these tests."""

import datetime as dt
import random
from collections import Counter
from statistics import mean

import pytest

from rawlake.operators.sequences import rare_sequences
from rawlake.streaming.timeouts import current_timeouts, start_timeouts


@pytest.mark.parametrize("longest", [2, 4])
def test_rare_orders(spark, longest):
    chance = random.Random(1)
    events = [(key, at, chance.choices(["a", "b", "c", "d", None], [9, 9, 5, 1, 1])[0])
              for key in [*range(80), None] for at in range(chance.randint(0, 6))]
    held = {}
    for key in range(80):
        values = [value for one, _, value in events if one == key and value]
        path = [value for place, value in enumerate(values) if not place or value != values[place - 1]]
        held[key] = {tuple(path[i:i + size]) for size in range(2, longest + 1) for i in range(len(path) - size + 1)}
    counts = Counter(run for runs in held.values() for run in runs)
    usual = {size: mean(count for run, count in counts.items() if len(run) == size) for size in range(2, longest + 1)}
    rare = {run for run, count in counts.items() if count < 0.3 * usual[len(run)]}
    inner = lambda run: {run[i:i + size] for size in range(2, len(run)) for i in range(len(run) - size + 1)}
    expected = {(key, run, counts[run]) for key, runs in held.items() for run in runs & rare if not inner(run) & rare}
    frame = spark.createDataFrame(events, "key int, at int, value string")
    found = rare_sequences(frame, "key", "value", ["at"], longest, 0.3).collect()
    assert expected and len(found) == len(expected)
    assert {(row.key, tuple(row.sequence), row.n_keys) for row in found} == expected


def test_timeouts_are_corrected_by_late_events_and_survive_a_restart(spark, scratch):
    chance, start = random.Random(2), dt.datetime(2024, 1, 1)
    rows = [(chance.choice(["a", "b", "c", "d", None]), chance.choice([None, *(start + dt.timedelta(days=10 * n) for n in range(30))]),
             chance.choice([True, False, False, None])) for _ in range(60)]
    rows += [("e", start, False), ("e", start + dt.timedelta(days=30), False), ("f", start + dt.timedelta(days=289), False)]
    chance.shuffle(rows)
    schema, incoming, report = "key string, at timestamp_ntz, ends boolean", f"{scratch}/incoming", f"{scratch}/report"
    for part in range(3):
        known = rows[:(part + 1) * 21]
        # The last delivery repeats all rows.
        spark.createDataFrame(known if part == 2 else known[part * 21:], schema).coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(schema).parquet(incoming)
        start_timeouts(stream, report, f"{scratch}/checkpoint").awaitTermination()
        events = {}
        for key, at, ends in known:
            if key and at:
                events.setdefault(key, {})[at] = events.get(key, {}).get(at, False) or bool(ends)
        now = max(at for times in events.values() for at in times)
        expected = set()
        for key, times in events.items():
            ordered = sorted(times)
            for at, after in zip(ordered, [*ordered[1:], None]):
                if not times[at] and (after or now) - at > dt.timedelta(days=30):
                    expected.add((key, at, after))
        found = current_timeouts(spark, report).collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected
