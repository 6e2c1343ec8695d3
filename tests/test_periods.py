"""Tests for sessionization and alerts against a chronological scan of each station's readings."""

import random

import pytest

from hazeline.operators.periods import AlertRule, SessionRule
from tests.support import assert_same_rows, at, make_df


def periods(spark, rule, points):
    return rule.periods(rule.day_pieces(make_df(spark, rule.POINTS, points)))


def test_sessions_split_only_on_gaps_over_three_hours(spark):
    rng, points, expected = random.Random(7), [], []
    for location_id in range(5):
        seconds, sessions = 0, []
        for _ in range(200):
            gap_seconds = rng.choice([0.5, 600, 7200, 10800, 10800, 10800.5, 200_000])
            seconds += gap_seconds
            if gap_seconds > 10800 or not sessions:
                sessions.append([])
            sessions[-1].append(at(seconds=seconds))
        points += [
            (location_id, timestamp) for session in sessions for timestamp in session
        ]
        expected += [
            (location_id, session[0], session[-1], len(session)) for session in sessions
        ]
    assert_same_rows(periods(spark, SessionRule(), points), expected)


def test_alerts_open_above_fifty_and_clear_at_twenty_five(spark):
    rng, points, expected = random.Random(8), [], []
    for location_id, clean_probability in enumerate([0, 0.02, 0.1, 0.3, 0.6, 1]):
        seconds, alert = 0, None
        for _ in range(600):
            seconds += rng.choice([1, 1, 5, 5, 5, 300, 300, 4000, 50_000])
            is_clean = rng.random() < clean_probability
            level = rng.choice(
                [3.0, 25.0] if is_clean else [25.1, 50.0, rng.uniform(50, 300)]
            )
            timestamp = at(seconds=seconds)
            points += [
                (location_id, timestamp, level),
                (location_id, timestamp, level / 4),
            ]
            if alert and level <= 25:
                alert["cleared_at"], alert = timestamp, None
            elif alert:
                alert["peak"] = max(alert["peak"], level)
            elif level > 50:
                alert = {
                    "id": location_id,
                    "opened_at": timestamp,
                    "cleared_at": None,
                    "peak": level,
                }
                expected.append(alert)
    alerts_df = periods(spark, AlertRule(), points)
    assert_same_rows(alerts_df, [tuple(alert.values()) for alert in expected])


def test_alert_rule_rejects_clear_threshold_above_open_threshold():
    with pytest.raises(ValueError):
        AlertRule(opens_above=20, clears_at=30)
