"""Invariant checks for plans with nondeterministic or approximate results.

Each function is named after its plan and takes a ``Capture`` and the plan's output rows.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise
from operator import attrgetter, itemgetter
from statistics import fmean

import numpy as np

from tests.support.capture import Event, group_by
from tests.support.expected import CUTOVER, DAY, HOUR
from tests.support.rows import assert_same_rows
from tests.support.rules import MILLISECOND, floor_time, make_sort_key


def preview_events(c, rows):
    assert len(rows) == min(5, len(c.events))
    assert Counter(make_sort_key(*row) for row in rows) <= Counter(
        make_sort_key(*e) for e in c.events
    )


def write_sorted_table(c, rows):
    assert_same_rows([row[:-2] for row in rows], c.events)
    key_ranges = []
    for file_rows in group_by(
        sorted(rows, key=itemgetter(-1)), itemgetter(-2)
    ).values():
        keys = [
            attrgetter("auth_id", "event_time")(Event(*row[:-2])) for row in file_rows
        ]
        assert keys == sorted(keys)
        key_ranges.append((keys[0], keys[-1]))
    assert all(prev[1] <= curr[0] for prev, curr in pairwise(sorted(key_ranges)))


recluster_event_table = write_sorted_table


def repartition_topic_by_key(c, rows):
    by_key = group_by(c.records, attrgetter("record_key")).values()
    numbered = (pair for records in by_key for pair in enumerate(records, 1))
    expected = [(*r.position, r.record_key, len(r.msg_value), n) for n, r in numbered]
    assert_same_rows([(*row[:5], row[7]) for row in rows], expected)
    assert len({row[5:7] for row in rows}) == len(rows)
    assert all(0 <= row[5] < 12 and row[6] >= 0 for row in rows)
    for key_rows in group_by(sorted(rows, key=itemgetter(7)), itemgetter(3)).values():
        assert all(
            prev[5] == curr[5] and prev[6] < curr[6]
            for prev, curr in pairwise(key_rows)
        )
    key_counts = Counter(partition for _, partition in set(map(itemgetter(3, 5), rows)))
    assert (
        key_counts.total() < 1_000 or max(key_counts.values()) <= key_counts.total() / 6
    )


def replay_topic_in_batches(c, rows):
    messages = c.json_topic("feed_a")
    expected = [
        (*m.place[1:], None if m.msg_value is None else len(m.msg_value))
        for m in messages
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        count <= 5_000 for count in Counter(map(itemgetter(0, 3), rows)).values()
    )
    for partition_rows in group_by(sorted(rows), itemgetter(0)).values():
        assert all(prev[3] <= curr[3] for prev, curr in pairwise(partition_rows))


def sample_whole_keys(c, rows):
    sampled_keys = {row[3] for row in rows}
    key_count = len({r.record_key for r in c.records})
    sampled_records = [r for r in c.records if r.record_key in sampled_keys]
    assert_same_rows(
        rows, [(*r.position, r.record_key, r.arrival_time) for r in sampled_records]
    )
    assert abs(len(sampled_keys) - key_count / 10) <= 1.5 * math.sqrt(key_count) + 1


def approx_distinct_keys(c, rows):
    periods = group_by(c.records, lambda r: ("all", None))
    periods |= group_by(c.records, lambda r: ("day", floor_time(r.arrival_time, DAY)))
    periods |= group_by(c.records, lambda r: ("hour", floor_time(r.arrival_time, HOUR)))
    assert_same_rows(
        [row[:3] for row in rows], [(*p, len(group)) for p, group in periods.items()]
    )
    for grain, start, _, estimate in rows:
        exact_count = len({r.record_key for r in periods[grain, start]})
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def approx_repeat_delay_quantiles(c, rows):
    by_key = group_by(c.records, attrgetter("record_key"))
    repeats = (pair for records in by_key.values() for pair in pairwise(records))
    by_kind = group_by(
        repeats, lambda p: "same_feed" if p[0].feed == p[1].feed else "cross_feed"
    )
    expected = [
        (kind, p, len(pairs))
        for kind, pairs in by_kind.items()
        for p in (500, 900, 990, 999)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for kind, permille, count, estimate in rows:
        delays = sorted(
            (b.arrival_time - a.arrival_time) // MILLISECOND for a, b in by_kind[kind]
        )
        min_rank = bisect_left(delays, estimate) + 1
        max_rank = bisect_right(delays, estimate)
        rank_tolerance = 0.001 * count + 1
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= permille * count / 1000
            <= max_rank + rank_tolerance
        )


def approx_heavy_keys(c, rows):
    for feed in "ab":
        counts = Counter(r.record_key for r in c.records if r.feed == feed)
        estimates = {
            key: estimate for row_feed, key, estimate in rows if row_feed == feed
        }
        total = counts.total()
        assert {
            key for key, count in counts.items() if count >= 0.01 * total
        } <= estimates.keys()
        for key, estimate in estimates.items():
            assert counts[key] >= 0.005 * total
            assert abs(estimate - counts[key]) <= 0.005 * total


def approx_seen_before(c, rows):
    counts = Counter(r.record_key for r in c.records if r.feed == "b")
    assert_same_rows([row[:2] for row in rows], counts.items())
    archived_keys = {row.id for row in c.table("auth_archive")}
    assert all(flagged for key, _, flagged in rows if key in archived_keys)
    unseen_key_flags = [flagged for key, _, flagged in rows if key not in archived_keys]
    assert sum(unseen_key_flags) <= 0.01 * len(unseen_key_flags) + 5


def _area_under_curve(scores, labels) -> float:
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    positives = [score for score, label in zip(scores, labels) if label]
    doubled_rank = fmean(
        bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives
    )
    return doubled_rank / (2 * len(negatives))


def decline_model(c, rows):
    labeled = [e for e in c.distinct_events if e.status in ("APPROVED", "DECLINED")]
    train_labels = [e.status == "DECLINED" for e in labeled if e.event_time < CUTOVER]
    held_out = {
        (e.auth_id, e.event_time): e for e in labeled if e.event_time >= CUTOVER
    }
    expected = [(*key, e.status == "DECLINED") for key, e in held_out.items()]
    assert_same_rows([row[:3] for row in rows], expected)
    labels = [row[2] for row in rows]
    probs = [row[3] for row in rows]
    assert all(0 <= prob <= 1 for prob in probs)
    if min(len(train_labels), len(rows)) >= 500:
        risk_scores = [held_out[row[:2]].risk_score for row in rows]
        assert (
            _area_under_curve(probs, labels)
            >= _area_under_curve(risk_scores, labels) - 0.03
        )
        base_rate = fmean(train_labels)
        brier_score = fmean((prob - label) ** 2 for prob, label in zip(probs, labels))
        assert brier_score < fmean((base_rate - label) ** 2 for label in labels)


def merchant_segments(c, rows):
    finite_events = (e for e in c.distinct_events if math.isfinite(e.amount))
    profiles = [
        (
            merchant,
            len(events),
            fmean(math.log1p(abs(e.amount)) for e in events),
            fmean(e.risk_score for e in events),
            fmean(e.status == "DECLINED" for e in events),
        )
        for merchant, events in group_by(
            finite_events, attrgetter("merchant_id")
        ).items()
        if len(events) >= 5
    ]
    assert_same_rows([row[:5] for row in rows], profiles, tolerance=1e-9)
    segments = np.array([row[5] for row in rows])
    assert set(segments) <= set(range(5))
    if len({row[2:5] for row in rows}) >= 50:
        assert len(set(segments)) == 5
        features = np.array([row[2:5] for row in rows])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95
        assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


def feed_volume_forecast(c, rows):
    counts = Counter((m.feed, floor_time(m.arrival_time, HOUR)) for m in c.feeds)
    feed_hours = [(feed, CUTOVER + n * HOUR) for feed in "ab" for n in range(24)]
    assert_same_rows(
        [row[:3] for row in rows], [(*key, counts[key]) for key in feed_hours]
    )
    assert all(0 <= row[3] < math.inf for row in rows)
    for feed, feed_rows in group_by(rows, itemgetter(0)).items():
        history = [counts[feed, CUTOVER - n * HOUR] for n in range(1, 49)]
        if sum(history) >= 2_000:
            baseline_error = sum(abs(row[2] - fmean(history)) for row in feed_rows)
            assert sum(abs(row[2] - row[3]) for row in feed_rows) < baseline_error
