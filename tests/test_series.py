import itertools
import random
import statistics

import pytest
from hazeline.operators.series import find_constant_runs, date_run_start
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_df,
    group_rows,
    make_reading,
    make_staged_df,
    collect_tuples,
)

GROUP_SCHEMA = {"group": "int", "value": "double"}


@pytest.mark.parametrize("block_seconds", [60, 3600, 10**7])
def test_constant_runs_match_sequential_scan(spark, block_seconds):
    rng, readings = random.Random(2), []
    for location_id, repeat_probability in enumerate([0.3, 0.7, 0.95, 1.0]):
        seconds, value = 0, 0.0
        for _ in range(400):
            seconds += rng.choice([0.001, 20, 200, 200, 5000])
            value = (
                value
                if rng.random() < repeat_probability
                else rng.choice([0.0, 1.0, 2.0])
            )
            readings.append(
                make_reading(value, at(seconds=seconds), location_id=location_id)
            )
    expected = [
        (*series_key, run[0]["datetime"], run[-1]["datetime"], len(run), value)
        for series_key, rows in group_rows(readings, "location_id", "parameter").items()
        for value, group in itertools.groupby(rows, lambda row: row["value"])
        if len(run := list(group)) >= 4
    ]
    assert_same_rows(
        find_constant_runs(make_staged_df(spark, readings), 4, block_seconds), expected
    )


def test_missing_date_starts_a_new_run(spark):
    run_starts = {(1, 0): 0, (1, 1): 0, (1, 3): 3, (2, 4): 4, (2, 5): 4}
    schema = {"group": "int", "measurement_date": "date"}
    dates_df = make_df(
        spark, schema, [(group, day(day_offset)) for group, day_offset in run_starts]
    )
    runs_df = dates_df.withColumn("start", date_run_start(["group"]))
    assert collect_tuples(runs_df) == [
        (group, day(n), day(start)) for (group, n), start in run_starts.items()
    ]
