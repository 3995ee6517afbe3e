"""Sessions, silences and republished messages on made-up micro-batches, one file each."""

import datetime as dt
import json
import os
import random

import pytest

from pulsepost.schemas import TOPIC_RECORD
from pulsepost.sources.topic import read_topic_files
from pulsepost.streaming.accounts import merged_runs, posting_sessions, silences, silent_accounts
from pulsepost.streaming.aggregates import SINGLE_WATERMARK, stream_posts
from pulsepost.streaming.queries import start
from pulsepost.streaming.republished import republished_messages

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def minutes(n):
    return DAY + dt.timedelta(minutes=n)


def write_batch(spark, folder, number, records):
    """One file of made-up records: (offset, broker minute, payload)."""
    os.makedirs(folder, exist_ok=True)
    rows = [("t", offset % 2, offset, minutes(at), 0, None, value) for offset, at, value in records]
    stage = os.path.join(folder, f"_stage{number}")
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(stage)
    part = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
    target = os.path.join(folder, f"b{number:03d}.parquet")
    os.rename(os.path.join(stage, part), target)
    os.utime(target, (1_000_000 + number,) * 2)


def post(user, at):
    return json.dumps({"username": user, "created_at": minutes(at).strftime("%Y-%m-%d %H:%M:%S"), "lang": "de"}).encode()


def batches_of_posts(batches):
    """Records for lists of (username, minute), the last of each batch landed twice."""
    offset = 0
    for batch in batches:
        records = []
        for user, at in batch:
            records.append((offset, at, post(user, at)))
            offset += 1
        yield records + records[-1:]


def run(spark, root, query, name="out"):
    records = read_topic_files(spark, f"{root}/in", max_files_per_trigger=1, starting="earliest")
    start(query(records), f"{root}/ck-{name}", path=f"{root}/{name}", available_now=True, conf=SINGLE_WATERMARK, partitions=2).awaitTermination()
    return sorted(tuple(r) for r in spark.read.parquet(f"{root}/{name}").collect())


def naive(at):
    return minutes(at).replace(tzinfo=None)


def posts_of(records):
    return stream_posts(records, None, ["username"])


# bob's post at 45 comes out of order; ann's at 71 extends a run by exactly 30 minutes, and that at 30 is late.
SESSIONS = [[("ann", 10), ("bob", 12)], [("ann", 41), (None, 45)], [("ann", 71), ("bob", 45)], [("unknown", 75), ("ann", 190)], [("ann", 30), ("bob", 300)]]


def test_sessions_close_once(spark, scratch):
    for number, records in enumerate(batches_of_posts(SESSIONS)):
        write_batch(spark, f"{scratch}/in", number, records)
    found = run(spark, scratch, lambda r: posting_sessions(posts_of(r)))
    assert found == [
        ("ann", naive(10), naive(10), 1), ("ann", naive(41), naive(71), 2), ("ann", naive(190), naive(190), 1),
        ("bob", naive(12), naive(12), 1), ("bob", naive(45), naive(45), 1), ("unknown", naive(45), naive(75), 2),
    ]


def states_of(spark, root, query):
    """The stateful operators of a run over one batch, with the most rows that each kept."""
    records = read_topic_files(spark, f"{root}/in", max_files_per_trigger=1, starting="earliest")
    q = start(query(records), f"{root}/ck-states", path=f"{root}/states", available_now=True, conf=SINGLE_WATERMARK, partitions=1)
    q.awaitTermination()
    kept = {}
    for operator in (o for p in q.recentProgress for o in p["stateOperators"]):
        kept[operator["operatorName"]] = max(kept.get(operator["operatorName"], 0), operator["numRowsTotal"])
    return kept


def test_sessions_make_no_python_call_for_each_account(spark, scratch):
    write_batch(spark, f"{scratch}/in", 0, next(batches_of_posts([[(f"user{n}", n % 7) for n in range(60)]])))
    kept = states_of(spark, scratch, lambda r: posting_sessions(posts_of(r)))
    assert kept and "applyInPandasWithState" not in kept


def test_silences_survive_a_stop_after_any_batch(spark, scratch):
    day = 24 * 60
    batches = [[("ann", 0), ("bob", 5)], [("ann", day), ("bob", 6)], [("eve", day + 10)], [("ann", 2 * day + 30), ("bob", 2 * day)], [("eve", 4 * day)]]
    for number, records in enumerate(batches_of_posts(batches)):
        write_batch(spark, f"{scratch}/in", number, records)
        # Every batch is a run of its own, from the same checkpoint.
        found = run(spark, scratch, lambda r: silent_accounts(posts_of(r)))
    # ann posted again exactly 24 hours after the first post, so that is no silence.
    assert found == [
        ("ann", naive(day), naive(2 * day + 29)), ("ann", naive(2 * day + 30), naive(4 * day - 1)),
        ("bob", naive(6), naive(day + 9)), ("bob", naive(2 * day), naive(4 * day - 1)), ("eve", naive(day + 10), naive(2 * day + 29)),
    ]


def test_silent_accounts_share_a_few_states(spark, scratch):
    write_batch(spark, f"{scratch}/in", 0, next(batches_of_posts([[(f"user{n}", n % 7) for n in range(60)]])))
    kept = states_of(spark, scratch, lambda r: silent_accounts(posts_of(r), groups=3))
    assert kept == {"applyInPandasWithState": 3}


def test_republished_messages_pair_across_batches(spark, scratch):
    batches = [
        [(0, 0, b"a"), (0, 0, b"a"), (1, 5, b"b"), (2, 6, None), (3, 6, b"")], [(4, 60, b"a"), (5, 66, b"b"), (6, 66, b""), (7, 61, b"{")],
        [(8, 70, b"a"), (9, 70, b"a"), (10, 121, b"{")], [(11, 500, b"a"), (12, 501, b"{")],
    ]
    for number, records in enumerate(batches):
        write_batch(spark, f"{scratch}/in", number, records)
    found = {(r[1], r[4]) for r in run(spark, scratch, republished_messages)}
    # In each pair the second record follows by at most an hour; 5 comes 61 minutes after 1.
    assert found == {(0, 4), (4, 8), (4, 9), (8, 9), (7, 10)}


@pytest.mark.parametrize("seed", range(20))
def test_silences_do_not_depend_on_when_posts_arrive(seed):
    rng = random.Random(seed)
    times = sorted(rng.randrange(1, 400) for _ in range(30))
    after, watermark, kept, reported, used = 20, 0, [], [], []
    for at in range(0, len(times), 3):
        arrived = [t for t in rng.sample(times[at : at + 3], 3) if t > watermark]
        used += arrived
        quiet, kept = silences(kept + arrived, watermark, after)
        reported += quiet
        watermark = max(watermark, max(times[: at + 3]) - 5)
    reported += silences(kept, 10_000, after)[0]
    used = sorted(set(used))
    assert reported == [t for t, later in zip(used, [*used[1:], 10**9]) if later - t > after]


def test_runs_merge_in_any_order():
    runs = [(50, 50, 1), (0, 10, 3), (40, 40, 1), (12, 20, 2), (81, 81, 1)]
    assert merged_runs(runs, 30) == [(0, 50, 7), (81, 81, 1)] == merged_runs(runs[::-1], 30)
