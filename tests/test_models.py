"""Model tests on synthetic station networks with known ground truth and on held-out sample days."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hazeline.models.linear import WEIGHTS, LinearModel
from hazeline.queries import models
from tests.metering import metered
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_df,
    group_rows,
    write_landing_tables,
    make_invalid_readings,
    make_reading,
    collect_dicts,
    run_sql,
    station,
    collect_tuples,
)


def write_station_network(folder, readings, stations):
    return write_landing_tables(
        folder,
        raw_measurements=[*readings, *make_invalid_readings()],
        raw_locations=stations,
    )


def simulate_log_levels(rng, length, autocorrelation):
    """Simulate log-scale levels as a zero-mean AR(1) process."""
    level, levels = 0.0, []
    for _ in range(length):
        level = autocorrelation * level + rng.normal(
            0, 0.4 * math.sqrt(1 - autocorrelation**2)
        )
        levels.append(level)
    return levels


def mean_absolute_log_error(rows, predict):
    return statistics.mean(
        abs(math.log1p(predict(r)) - math.log1p(r["actual_value"])) for r in rows
    )


def brier_score(rows, predict):
    return statistics.mean((predict(row) - row["exceeded"]) ** 2 for row in rows)


def median_absolute_error(rows, column):
    return statistics.median(abs(row[column] - row["monitor_value"]) for row in rows)


def test_model_save_load_round_trip(warehouse):
    table = warehouse.table("models/example", WEIGHTS)
    with pytest.raises(LookupError):
        LinearModel.load(table)
    model = LinearModel({"a": 0.1, "b": -2.0}, 1 / 3, fitted_on=7)
    model.save(table)
    assert LinearModel.load(table) == model


@pytest.mark.parametrize("rows", [2, 10])
def test_refit_handles_small_training_sets(spark, rows):
    prior = LinearModel(dict.fromkeys("abc", 0.0))
    schema = dict.fromkeys("abc", "double")
    training_df = make_df(
        spark, schema, [(float(n), 1.0, float(n // 5)) for n in range(rows)]
    )
    linear_model = prior.refit(training_df, 3 * col("a") + 1)
    assert (linear_model.weights["a"], linear_model.fitted_on) == (
        pytest.approx(3, abs=0.05),
        rows,
    )
    logistic_model = prior.refit(training_df, col("a") >= rows / 2, "binomial")
    assert logistic_model.weights["a"] > 0 and logistic_model.fitted_on == rows
    assert (
        prior.refit(training_df, lit(1))
        == prior.refit(training_df.limit(0), col("a"))
        == prior
    )


@pytest.mark.parametrize(
    ("run", "output"),
    [
        (models.forecast_city_pm25, "predicted_value"),
        (models.predict_next_day_exceedance, "probability"),
    ],
)
def test_forecast_has_no_target_leakage(spark, tmp_path, run, output):
    rng, last_day = np.random.default_rng(1), 24
    readings = [
        make_reading(15 * math.exp(level), at(days=day_offset), location_id=city)
        for city in range(8)
        for day_offset, level in enumerate(simulate_log_levels(rng, last_day + 1, 0.5))
        if (city, day_offset) != (0, 21)
    ]
    perturbed_readings = [
        r | {"value": 900.0} if r["datetime"] == at(days=last_day) else r
        for r in readings
    ]
    stations = [station(city, f"City {city}") for city in range(8)]
    before_df, after_df = (
        run(spark, write_station_network(tmp_path / name, rows, stations), day(20))
        for name, rows in {"before": readings, "after": perturbed_readings}.items()
    )
    forecasts = collect_tuples(before_df, "city", "measurement_date", output)
    assert len(forecasts) == 8 * 5 - 2
    assert_same_rows(after_df.select("city", "measurement_date", output), forecasts)


def test_forecast_falls_back_to_persistence_without_training_data(spark, tmp_path):
    folder = write_station_network(
        tmp_path, [make_reading(40.0), make_reading(0.0, at(days=1))], [station()]
    )
    (forecast,) = collect_dicts(models.forecast_city_pm25(spark, folder, day(0)))
    (exceedance,) = collect_dicts(
        models.predict_next_day_exceedance(spark, folder, day(0))
    )
    assert forecast["predicted_value"] == pytest.approx(40)
    assert 0.9 < exceedance["probability"] < 1


def test_calibration_removes_gain_and_humidity_bias(spark, tmp_path):
    rng = np.random.default_rng(2)
    readings = []
    stations = []
    unseen_device = 10
    no_humidity_device = 11
    cutoff_hour = 240
    for device in range(10, 16):
        monitor, gain = device - 10, rng.uniform(1.3, 1.6)
        stations.append(station(monitor, latitude=device))
        stations.append(station(device, latitude=device, is_monitor=False))
        for hour in range(cutoff_hour if device == unseen_device else 0, 360):
            true_value = rng.uniform(10, 60)
            humidity = rng.uniform(30, 95)
            device_value = (
                true_value * gain * (1 + (humidity / 130) ** 2) * rng.normal(1, 0.02)
            )
            readings.append(make_reading(true_value, at(hour), location_id=monitor))
            readings.append(
                make_reading(
                    5000.0 if hour == 9 else device_value, at(hour), location_id=device
                )
            )
            if device != no_humidity_device:
                readings.append(
                    readings[-1] | {"parameter": "relativehumidity", "value": humidity}
                )

    calibrated_df = models.calibrate_low_cost_sensors(
        spark,
        write_station_network(tmp_path, readings, stations),
        at(cutoff_hour).date(),
    )
    rows_by_device = group_rows(collect_dicts(calibrated_df), "device_id")
    assert [len(rows) for rows in rows_by_device.values()] == [120] * 6
    for (device,), rows in rows_by_device.items():
        error_ratio = median_absolute_error(
            rows, "corrected_value"
        ) / median_absolute_error(rows, "device_value")
        assert error_ratio < (
            0.3 if device in (unseen_device, no_humidity_device) else 0.05
        )


def test_clusters_stations_by_local_diurnal_profile(spark, tmp_path):
    rng = np.random.default_rng(3)
    readings = []
    stations = []
    peak_hours = [2, 8, 14, 20]
    for location_id in range(24):
        timezone, utc_offset = (
            ("Asia/Tokyo", 9) if location_id % 3 else ("no such zone", 0)
        )
        stations.append(station(location_id, timezone=timezone))
        level = rng.uniform(20, 200)
        for hour in range(23 if location_id == 23 else 24):
            hour_effect = math.cos(
                (hour - peak_hours[location_id % 4]) * math.pi / 12
            ) + rng.normal(0, 0.1)
            readings.append(
                make_reading(
                    level * math.exp(hour_effect),
                    at(hour - utc_offset),
                    location_id=location_id,
                )
            )
    clusters_df = models.cluster_station_profiles(
        spark, write_station_network(tmp_path, readings, stations)
    )
    assert collect_tuples(clusters_df, "location_id", "cluster_id") == [
        (n, n % 4) for n in range(23)
    ]


def test_identical_profiles_share_one_cluster(spark, tmp_path):
    readings = [
        make_reading(time=at(hour), location_id=n) for n in (4, 5) for hour in range(24)
    ]
    clusters_df = models.cluster_station_profiles(
        spark, write_station_network(tmp_path, readings, [])
    )
    assert collect_tuples(clusters_df) == [(4, 0, 4), (5, 0, 4)]


def test_departures_match_dense_least_squares_fit(spark, tmp_path):
    rng = np.random.default_rng(4)
    sparse = [
        ("Gappy", n, day_offset)
        for n in range(20)
        for day_offset in rng.choice(12, 6, False)
    ]
    chained = [("Chain", 100 + n, n + step) for n in range(30) for step in range(3)]
    disconnected = [
        ("Split", 200 + n, n // 2 * 5 + step) for n in range(4) for step in range(3)
    ]
    station_days = (
        sparse
        + chained
        + disconnected
        + [("Alone", 300, day_offset) for day_offset in range(3)]
    )
    values = rng.uniform(0, 100, len(station_days))

    terms = [
        {f"station {n}", f"{city} on day {day_offset}"}
        for city, n, day_offset in station_days
    ]
    effects = sorted(set().union(*terms))
    design_matrix = np.array(
        [[effect in row for effect in effects] for row in terms], float
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, np.log1p(values))[0]
    expected = [
        (
            n,
            day(int(day_offset)),
            city,
            float(value),
            float((1 + value) / math.exp(fit)),
        )
        for (city, n, day_offset), value, fit in zip(station_days, values, fitted)
    ]

    readings = [
        make_reading(v, at(days=int(d)), location_id=n)
        for (_, n, d), v in zip(station_days, values)
    ]
    stations = [station(n, city) for city, n in {key[:2] for key in station_days}] + [
        station(400, "")
    ]
    folder = write_station_network(
        tmp_path, [*readings, make_reading(location_id=400)], stations
    )
    assert_same_rows(models.station_expected_levels(spark, folder), expected)
    assert_same_rows(
        models.station_expected_levels(spark, folder, block_size=3), expected
    )


def test_long_history_with_few_stations_avoids_quadratic_shuffle(spark, tmp_path):
    days = range(3000)
    readings = [
        make_reading(float(n * (d % 7)), at(days=d), location_id=n)
        for n in (1, 2)
        for d in days
    ]
    folder = write_station_network(tmp_path, readings, [station(1), station(2)])
    with metered(spark) as metrics:
        rows = collect_dicts(models.station_expected_levels(spark, folder))
    assert len(rows) == 6000 and metrics.rows_shuffled < 10 * 6000
    for key in ("location_id", "measurement_date"):
        for group in group_rows(rows, key).values():
            assert sum(math.log(row["departure"]) for row in group) == pytest.approx(
                0, abs=1e-8
            )


def test_distinguishes_drift_from_noise_weather_and_step_change(spark, tmp_path):
    rng = np.random.default_rng(5)
    hours = range(0, 32 * 24, 2)
    faults = {
        0: lambda days: 0.03 * max(0, days - 12),
        1: lambda days: -0.04 * max(0, days - 18),
        2: lambda days: 0.5 * (days > 16),
    }
    shared_levels = simulate_log_levels(rng, len(hours), 0.97)
    readings = []
    for n in [*range(9), 20]:
        for hour, level in zip(hours, shared_levels):
            error = rng.normal(0, 0.1) + (faults[n](hour / 24) if n in faults else 0)
            readings.append(
                make_reading(
                    math.exp(3 + n / 9 + level + error), at(hour), location_id=n
                )
            )
    stations = [
        *(station(n, "Alba" if n else None) for n in range(9)),
        station(20, "Far", latitude=40.0),
    ]
    drift_df = models.detect_sensor_drift(
        spark, write_station_network(tmp_path, readings, stations)
    )

    rising, falling, *others = collect_dicts(
        drift_df.filter("location_id < 20").orderBy("location_id")
    )
    assert [(row["drifting"], row["onset_date"]) for row in others] == [
        (False, None)
    ] * 7
    for row, onset, drift_pct in [(rising, day(12), 3), (falling, day(18), -4)]:
        assert row["drifting"] and abs((row["onset_date"] - onset).days) <= 2
        assert row["drift_pct_per_day"] == pytest.approx(drift_pct, abs=0.6)


def test_every_sensor_gets_a_drift_status(spark, tmp_path):
    rng = np.random.default_rng(7)
    hours = range(0, 32 * 24, 3)
    shared_levels = simulate_log_levels(rng, len(hours), 0.97)
    # Station 0 drifts to zero in a three-station city; 3 and 4 are in single-station towns 20 and 40 km away.
    gains = {
        0: lambda d: min(1, max(0, (28 - d) / 16)),
        3: lambda d: 1.05 ** max(0, d - 12),
    }
    gains |= {6: lambda d: 0}
    readings = [
        make_reading(
            20 * gain * math.exp(level + rng.normal(0, 0.05)), at(hour), location_id=n
        )
        for n in range(8)
        for hour, level in zip(hours[: 40 if n == 7 else None], shared_levels)
        for gain in [gains[n](hour / 24) if n in gains else 1]
    ]
    latitudes = {3: 15.2, 4: 15.4, 5: 40.0, 6: 41.0, 7: 45.0}
    stations = [
        *map(station, range(3)),
        *(
            station(n, f"Town {n}", latitude=latitude)
            for n, latitude in latitudes.items()
        ),
    ]
    drift_df = models.detect_sensor_drift(
        spark, write_station_network(tmp_path, readings, stations)
    )
    assert collect_tuples(drift_df, "location_id", "status", "basis", "reason") == [
        (0, "drifting", "city", None),
        (1, "steady", "city", None),
        (2, "steady", "city", None),
        (3, "drifting", "nearby", None),
        (4, "steady", "nearby", None),
        (5, "not_judged", None, "too_few_neighbours"),
        (6, "not_judged", None, "always_zero"),
        (7, "not_judged", None, "too_few_days"),
        (2**40, "not_judged", None, "no_parameter"),
        (2**40, "not_judged", None, "too_few_days"),
    ]


def test_outages_of_any_length_are_imputed_or_have_a_skip_reason(spark, tmp_path):
    def make_series(location_id, *day_offsets):
        timestamps = (
            at(hour, day_offset) for day_offset in day_offsets for hour in (0, 12, 23)
        )
        return [
            make_reading(time=timestamp, location_id=location_id)
            for timestamp in timestamps
        ]

    complete = make_series(1, *range(404))
    gap = make_series(2, 0, 1, 402, 403)
    ongoing = make_series(3, *range(399))
    bad_timestamp = make_series(4, -36500, *range(404))
    sparse = [
        make_reading(location_id=5),
        make_reading(time=at(days=403), location_id=5),
    ]
    stations = [station(n) for n in range(1, 6)]
    folder = write_landing_tables(
        tmp_path,
        raw_measurements=complete + gap + ongoing + bad_timestamp + sparse,
        raw_locations=stations,
    )
    rows = collect_dicts(models.impute_long_outages(spark, folder))

    outages = group_rows(rows, "location_id", "outage_hours", "ongoing", "reason")
    assert {outage: len(outage_rows) for outage, outage_rows in outages.items()} == {
        (2, 400 * 24, False, None): 400 * 24,
        (3, 5 * 24, True, None): 5 * 24,
        (4, 36499 * 24, False, "network_silent"): 1,
        (5, 403 * 24 - 1, False, "reports_rarely"): 1,
    }
    assert all(
        row["estimate"] == (None if row["reason"] else pytest.approx(10))
        for row in rows
    )


def test_imputed_values_are_close_to_held_out_readings(spark, tmp_path):
    rng = np.random.default_rng(6)
    shared_levels = simulate_log_levels(rng, 20 * 24, 0.9)
    ground_truth = {
        (n, hour): math.exp(
            3 + n / 5 + level + math.sin(hour * math.pi / 12 + n) / 2 + noise
        )
        for n in range(7)
        for (hour, level), noise in zip(
            enumerate(shared_levels), rng.normal(0, 0.05, len(shared_levels))
        )
    }
    held_out_hours = {
        0: range(100, 148),
        1: range(300, 323),
        5: range(200, 224),
        6: range(50, 90),
    }
    readings = [
        make_reading(value, at(hour), location_id=n)
        for (n, hour), value in ground_truth.items()
        if hour not in held_out_hours.get(n, ())
    ]
    readings += [
        make_reading(time=at(days=day_offset), location_id=7)
        for day_offset in (0, 6, 12)
    ]
    stations = [
        *map(station, range(5)),
        station(5, "Next Door"),
        station(6, "Far", latitude=40.0),
    ]
    imputed = collect_dicts(
        models.impute_long_outages(
            spark, write_station_network(tmp_path, readings, stations)
        )
    )

    outages = group_rows(
        (row for row in imputed if not row["reason"]), "location_id", "basis"
    )
    tolerances = {(0, "city"): 0.1, (5, "region"): 0.1, (6, "own_pattern"): 0.5}
    assert set(outages) == set(tolerances)
    for (n, basis), rows in outages.items():
        estimates = {row["hour_start"]: row["estimate"] for row in rows}
        assert sorted(row["hour_start"] for row in rows) == [
            at(hour) for hour in held_out_hours[n]
        ]
        errors = [
            abs(math.log(estimates[at(hour)] / ground_truth[n, hour]))
            for hour in held_out_hours[n]
        ]
        assert statistics.mean(errors) < tolerances[n, basis]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
class TestOnHeldOutDays:
    @pytest.fixture
    def folder(self, data_root, scale):
        return str(data_root / scale)

    @pytest.fixture
    def training_facts(self, folder):
        facts = run_sql(folder, "build_city_daily_aqi").to_pylist()
        return [
            row for row in facts if row["measurement_date"] < models.TRAINING_CUTOFF
        ]

    def test_forecast_beats_persistence_and_median_baselines(
        self, spark, folder, training_facts
    ):
        rows = collect_dicts(models.forecast_city_pm25(spark, folder))
        levels = [
            row["city_avg_value"]
            for row in training_facts
            if row["parameter"] == "pm25"
        ]
        median = statistics.median(levels)
        error = mean_absolute_log_error(rows, lambda r: r["predicted_value"])
        assert error < mean_absolute_log_error(rows, lambda row: row["previous_value"])
        assert error < mean_absolute_log_error(rows, lambda row: median)

    def test_exceedance_model_beats_persistence_and_base_rate_baselines(
        self, spark, folder, training_facts
    ):
        rows = collect_dicts(models.predict_next_day_exceedance(spark, folder))
        pollutant_facts = [
            r for r in training_facts if r["parameter"] in ("pm25", "pm10", "no2", "o3")
        ]
        base_rate = statistics.mean(
            row["exceeds_who_guideline"] for row in pollutant_facts
        )
        score = brier_score(rows, lambda row: row["probability"])
        assert score <= 0.9 * brier_score(rows, lambda row: row["previous_exceeded"])
        assert score <= 0.9 * brier_score(rows, lambda row: base_rate)

    def test_calibration_at_least_halves_the_error(self, spark, folder):
        rows = collect_dicts(models.calibrate_low_cost_sensors(spark, folder))
        assert (
            median_absolute_error(rows, "corrected_value")
            <= median_absolute_error(rows, "device_value") / 2
        )


def test_sample_stations_are_close_to_their_cluster_centroid(spark, data_root):
    folder = data_root / "sf0.01"
    cluster_by_station = dict(
        collect_tuples(
            models.cluster_station_profiles(spark, str(folder)),
            "location_id",
            "cluster_id",
        )
    )
    pm25_readings = (
        row
        for row in run_sql(folder, "local_readings").to_pylist()
        if row["parameter"] == "pm25"
    )
    rows_by_station_hour = group_rows(pm25_readings, "location_id", "measurement_hour")
    means = np.array(
        [
            [
                np.log1p(
                    [row["value_normalized"] for row in rows_by_station_hour[n, hour]]
                ).mean()
                for hour in range(24)
            ]
            for n in cluster_by_station
        ]
    )
    profiles = means - means.mean(axis=1, keepdims=True)
    _, labels = np.unique(list(cluster_by_station.values()), return_inverse=True)
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert len(profiles) >= 20 and (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((profiles - centroids[labels]) ** 2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2
