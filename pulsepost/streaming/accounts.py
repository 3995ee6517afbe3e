"""What single accounts do over time: sessions of posts, and silences, reported as the watermark passes.

Both keep a small state for each account. A post that arrives at or behind the watermark is dropped as late, so
everything up to the watermark is final: a session or silence that ends there is
reported once, and then forgotten. Watermarks are whole milliseconds.

Start these queries with :func:`pulsepost.streaming.queries.start` and
:data:`pulsepost.streaming.aggregates.SINGLE_WATERMARK`, so that posts are judged
by the watermark that the previous micro-batch left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MINUTE = 60_000_000


def _named(posts: DataFrame, delay: str) -> DataFrame:
    """Posts with their watermark; a NULL username is named 'unknown'."""
    return posts.withWatermark("event_time", delay).select(F.coalesce("username", F.lit("unknown")).alias("username"), "event_time", "partition", "offset")


def _watermark(state: GroupState) -> int:
    return max(0, state.getCurrentWatermarkMs()) * 1000


def _wake(state: GroupState, due: int) -> None:
    """Call again in the first micro-batch whose watermark is at or after ``due``."""
    state.setTimeoutTimestamp(-(-due // 1000) - 1)


def merged_runs(runs: Iterable[tuple[int, int, int]], gap: int) -> list[tuple[int, int, int]]:
    """Join runs of posts (start, end, posts) that are no more than ``gap`` apart."""
    out: list[tuple[int, int, int]] = []
    for start, end, n in sorted(runs):
        if out and start - out[-1][1] <= gap:
            first, last, before = out[-1]
            out[-1] = (first, max(last, end), before + n)
        else:
            out.append((start, end, n))
    return out


def posting_sessions(posts: DataFrame, gap_minutes: int = 30, delay: str = "1 minute") -> DataFrame:
    """Each account's runs of posts without a longer gap: username, session_start, session_end, n_posts.

    ``posts`` has event_time, username, partition and offset. A session is emitted once
    no post that could still arrive can extend it. A record that is delivered again
    counts once: the keys of posts ahead of the watermark are kept, and a copy of any
    other post is late.
    """
    once = _named(posts, delay).dropDuplicates(["partition", "offset", "event_time"])
    runs = once.groupBy(F.session_window("event_time", f"{gap_minutes} minutes").alias("run"), "username")
    found = runs.agg(F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("n_posts"))
    return found.select("username", F.col("run.start").alias("session_start"), "session_end", "n_posts")


def silences(times: Iterable[int], watermark: int, after: int) -> tuple[list[int], list[int]]:
    """Split post times into those that a silence of ``after`` has followed by now, and those to remember.

    To be remembered are the newest time up to the watermark, unless its silence is
    over, and all times ahead of it: posts may still arrive between those.
    """
    times = sorted(set(times))
    quiet = [at for at, later in zip(times, [*times[1:], None]) if at + after <= watermark and (later is None or later > at + after)]
    settled = [at for at in times if at <= watermark][-1:]
    return quiet, [at for at in settled if at not in quiet] + [at for at in times if at > watermark]


def silent_accounts(posts: DataFrame, hours: int = 24, delay: str = "1 minute", groups: int = 4) -> DataFrame:
    """Accounts that have not posted for ``hours`` after a post: username, last_post, reported_at.

    ``posts`` is as in :func:`posting_sessions`. ``reported_at`` is the first watermark
    at or after the end of the silence. An account that posts again can be reported again.

    Accounts are dealt to ``groups`` groups that share a state and a timer, since a call
    for each account takes far longer than its few posts. A group looks again only at
    accounts that posted or are due. Give a few groups for each state store, and the
    same number at every restart.
    """
    after = hours * 60 * MINUTE

    def advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = _watermark(state)
        known = list(zip(*state.get)) if state.exists else []
        posted = set() if state.hasTimedOut else {post for batch in batches for post in zip(batch["username"].tolist(), batch["at"].tolist())}
        changed = {name for name, _ in posted} | {name for name, at in known if at + after <= watermark}
        of_account = defaultdict(list)
        for name, at in chain((post for post in known if post[0] in changed), posted):
            of_account[name].append(at)
        found, kept = [], [post for post in known if post[0] not in changed]
        for name, times in of_account.items():
            quiet, remembered = silences(times, watermark, after)
            found += [(name, at, watermark) for at in quiet]
            kept += [(name, at) for at in remembered]
        if kept:
            state.update(tuple(list(column) for column in zip(*kept)))
            _wake(state, min(at for _, at in kept) + after)
        else:
            state.remove()
        if found:
            yield pd.DataFrame(found, columns=["username", "last", "reported"])

    dealt = _named(posts, delay).select(F.pmod(F.xxhash64("username"), F.lit(groups)).alias("dealt"), "username", "event_time", F.unix_micros("event_time").alias("at"))
    found = dealt.groupBy("dealt").applyInPandasWithState(advance, "username string, last long, reported long", "names array<string>, times array<long>", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("username", F.timestamp_micros("last").alias("last_post"), F.timestamp_micros("reported").alias("reported_at"))
