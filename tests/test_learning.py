import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from skyledger.learning import jobs
from skyledger.learning.covariance import fit_apparent_temperature
from skyledger.learning.network_index import fit_network_index
from skyledger.learning.predictors import (
    FamilyImputer,
    RainProbability,
    TemperatureForecast,
)
from skyledger.learning.regimes import find_regimes
from skyledger.sources.tables import read_readings, read_table
from tests.brute_force import find_connected_components, group_by_first_column
from tests.builders import (
    collect_sorted_column,
    day,
    make_df,
    hour,
    make_landing_df,
    make_reading,
)
from tests.compare import assert_same_rows, fetch_reference_rows

CUT_OFF = datetime(2024, 3, 1)
HOUR = timedelta(hours=1)


def load_hourly_values(data_dir: str, column: str) -> dict:
    rows = fetch_reference_rows(
        data_dir, "hourly_values", f"location_id, local_hour, {column}"
    )
    return {row[:2]: row[2] for row in rows if row[2] is not None}


def assert_no_future_leakage(
    spark, data_dir, predictor, model_path, result, output_col
):
    """Assert that the saved model reproduces the job's predictions for an hour using only readings up to that hour."""
    history = read_readings(spark, data_dir).filter(
        "date_local < TIMESTAMP_NTZ '2024-03-05 13:00:00'"
    )
    scored = {
        row[:2]: row[output_col]
        for row in predictor.score(history, model_path).collect()
    }
    boundary_rows = [
        row for row in result if row.issue_hour == datetime(2024, 3, 5, 12)
    ]
    assert boundary_rows
    assert [scored[row[:2]] for row in boundary_rows] == pytest.approx(
        [row[output_col] for row in boundary_rows]
    )


def test_temperature_forecast_beats_persistence_baseline(spark, medium_dir, folder):
    temperatures = load_hourly_values(medium_dir, "temperature")
    examples = [
        (
            location_id,
            issue_hour,
            current,
            temperatures.get((location_id, issue_hour + 6 * HOUR)),
        )
        for (location_id, issue_hour), current in temperatures.items()
        if issue_hour >= CUT_OFF
    ]
    result = jobs.temperature_forecast(spark, medium_dir, folder).collect()
    assert_same_rows(
        [row[:4] for row in result],
        [example for example in examples if example[3] is not None],
    )
    current, actual, predicted = np.array([row[2:] for row in result]).T
    assert np.abs(predicted - actual).mean() <= 0.75 * np.abs(current - actual).mean()
    model_path = f"{folder}/models/temperature"
    assert_no_future_leakage(
        spark, medium_dir, TemperatureForecast(), model_path, result, "predicted"
    )


def test_rain_probability_beats_base_rate(spark, medium_dir, folder):
    precipitation = load_hourly_values(medium_dir, "mm")
    future_precipitation = {
        (location_id, issue_hour): [
            precipitation.get((location_id, issue_hour + step * HOUR))
            for step in (1, 2, 3)
        ]
        for location_id, issue_hour in precipitation
    }
    examples = [
        (*key, max(values) > 0)
        for key, values in future_precipitation.items()
        if None not in values
    ]
    result = jobs.rain_probability_forecast(spark, medium_dir, folder).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [example for example in examples if example[1] >= CUT_OFF],
    )
    base_rate = np.mean(
        [example[2] for example in examples if example[1] + 3 * HOUR < CUT_OFF]
    )
    rained, probability = np.array([row[2:] for row in result], dtype=float).T
    assert 0 <= probability.min() and probability.max() <= 1
    assert np.mean((probability - rained) ** 2) <= 0.75 * np.mean(
        (base_rate - rained) ** 2
    )
    assert_no_future_leakage(
        spark,
        medium_dir,
        RainProbability(),
        f"{folder}/models/rain",
        result,
        "probability",
    )


def test_family_imputation_is_accurate_without_target_leakage(
    spark, medium_dir, folder
):
    family_by_code = dict(fetch_reference_rows(medium_dir, "weather_codes"))
    hourly_rows = fetch_reference_rows(
        medium_dir, "hourly_values", "location_id, local_hour, weather_code"
    )
    imputed = jobs.weather_code_imputation(spark, medium_dir, folder)
    result = imputed.collect()
    held_out = [
        (location_id, local_hour, family_by_code.get(code))
        for location_id, local_hour, code in hourly_rows
        if local_hour >= CUT_OFF or code not in family_by_code
    ]
    assert_same_rows([row[:3] for row in result], held_out)
    matches_by_family = group_by_first_column(
        (row.family, row.predicted_family == row.family) for row in result if row.family
    )
    assert (
        np.mean(
            [
                np.mean(matches)
                for matches in matches_by_family.values()
                if len(matches) >= 0.02 * len(result)
            ]
        )
        >= 0.6
    )

    unlabelled = read_readings(spark, medium_dir).withColumn(
        "weather_code", F.lit(None).cast("int")
    )
    imputer = FamilyImputer(read_table(spark, medium_dir, "weather_codes"))
    scored = imputer.score(unlabelled, f"{folder}/models/weather_family")
    assert imputed.drop("family").exceptAll(scored.drop("family")).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        jobs.temperature_forecast,
        jobs.rain_probability_forecast,
        jobs.weather_code_imputation,
    ],
)
def test_edge_case_rows_get_valid_predictions(spark, awkward_dir, job):
    predictions = [row[-1] for row in job(spark, awkward_dir).collect()]
    assert predictions and all(
        isinstance(value, str) or np.isfinite(value) for value in predictions
    )


def test_forecast_falls_back_to_persistence_without_training_data(spark, small_dir):
    result = jobs.temperature_forecast(
        spark, small_dir, cut_off=date(1900, 1, 1)
    ).collect()
    assert result and all(row.predicted == row.issue_temperature for row in result)
    imputed = jobs.weather_code_imputation(
        spark, small_dir, cut_off=date(1900, 1, 1)
    ).collect()
    assert {row.predicted_family for row in imputed} == {None}


def test_models_train_on_one_day_of_constant_readings(spark, folder):
    readings = make_landing_df(
        spark, [make_reading(1, hour(offset)) for offset in range(36)]
    )
    predictors = {
        "predicted": TemperatureForecast(),
        "probability": RainProbability(),
        "predicted_family": FamilyImputer(
            make_df(spark, "weather_codes", [(3, "cloud")])
        ),
    }
    results = [
        set(
            collect_sorted_column(
                predictor.train_and_test(readings, day(1), folder), output_col
            )
        )
        for output_col, predictor in predictors.items()
    ]
    assert results == [{5.25}, {0.0}, {"cloud"}]
    assert collect_sorted_column(find_regimes(readings, folder), "regime") == [0]


def test_regime_clusters_are_compact_and_model_is_saved(spark, medium_dir, folder):
    hourly_rows = fetch_reference_rows(
        medium_dir,
        "hourly_values",
        "location_id, local_day, temperature, humidity, wind, mm",
    )
    rows_by_location_day = group_by_first_column(
        (row[:2], *row[2:]) for row in hourly_rows if None not in row
    )
    complete_days = {
        key: rows for key, rows in rows_by_location_day.items() if len(rows) == 24
    }
    expected = [
        (*key, *(np.mean(rows, axis=0) * [1, 1, 1, 24]).tolist())
        for key, rows in complete_days.items()
    ]
    result = jobs.weather_regimes(spark, medium_dir, folder).collect()
    assert_same_rows([row[:6] for row in result], expected)
    features = np.array([row[2:6] for row in result])
    regimes = np.array([row.regime for row in result])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(regimes) == set(range(6))
    squared_distances = np.stack(
        [
            ((scaled - scaled[regimes == cluster_id].mean(axis=0)) ** 2).sum(axis=1)
            for cluster_id in range(6)
        ]
    )
    assert (squared_distances.argmin(axis=0) == regimes).mean() >= 0.9
    assert (
        squared_distances[regimes, np.arange(len(regimes))].sum()
        <= 0.55 * (scaled**2).sum()
    )
    assert (
        len(PipelineModel.load(f"{folder}/models/regimes").stages[-1].clusterCenters())
        == 6
    )


@pytest.fixture(scope="module")
def four_measures(awkward_dir):
    columns = "location_id, local_hour, temperature, humidity, wind, apparent"
    rows_by_location = group_by_first_column(
        row
        for row in fetch_reference_rows(awkward_dir, "hourly_values", columns)
        if None not in row
    )
    return {
        location_id: rows
        for location_id, rows in rows_by_location.items()
        if len(rows) >= 48
    }


def test_apparent_temperature_fit_matches_ordinary_least_squares(
    spark, awkward_dir, four_measures
):
    expected = []
    for location_id, rows in four_measures.items():
        design_matrix = np.array([(1, *row[1:4]) for row in rows])
        targets = np.array([row[4] for row in rows])
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, targets)
        fit = [
            *coefficients.tolist(),
            float(np.sqrt(np.mean((design_matrix @ coefficients - targets) ** 2))),
        ]
        expected.append((location_id, len(rows), *(fit if rank == 4 else [None] * 5)))
    assert Counter(row[2] is None for row in expected).keys() == {True, False}
    assert_same_rows(jobs.apparent_temperature_fit(spark, awkward_dir), expected)


def test_collinear_features_yield_null_fit(spark):
    rows = [
        make_reading(
            1,
            hour(offset),
            temperature_2m=offset / 10,
            relative_humidity_2m=offset % 7,
            wind_speed_10m=offset / 10 + offset % 7 * 0.3,
        )
        for offset in range(60)
    ]
    assert_same_rows(
        fit_apparent_temperature(make_landing_df(spark, rows)), [(1, 60, *[None] * 5)]
    )


def test_outlier_scores_are_squared_mahalanobis_distances(
    spark, awkward_dir, four_measures
):
    expected = []
    for location_id, rows in four_measures.items():
        centred = np.array([row[1:] for row in rows]) - np.mean(
            [row[1:] for row in rows], axis=0
        )
        if np.linalg.matrix_rank(centred, tol=1e-9) == 4:
            scores = (centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(axis=1)
            expected += [
                (location_id, row[0], score)
                for row, score in zip(rows, scores.tolist())
                if score > 25
            ]
    assert expected
    assert_same_rows(jobs.multivariate_outliers(spark, awkward_dir), expected)


def test_weibull_fit_maximises_likelihood(spark, awkward_dir):
    speeds_by_location = group_by_first_column(
        (location_id, value / 3.6)
        for (location_id, _), value in load_hourly_values(
            awkward_dir, "wind_aloft"
        ).items()
        if value > 0
    )
    expected = []
    for location_id, values in speeds_by_location.items():
        speeds, low, high = np.array(values), 0.01, 100.0
        while high - low > 1e-12:
            shape = (low + high) / 2
            gradient = (
                1 / shape
                + np.log(speeds).mean()
                - np.average(np.log(speeds), weights=speeds**shape)
            )
            low, high = (shape, high) if gradient > 0 else (low, shape)
        fit = (
            (low, float(np.mean(speeds**low) ** (1 / low)))
            if len(set(values)) > 1
            else (None, None)
        )
        expected.append(
            (
                location_id,
                len(speeds),
                float(speeds.mean()),
                float(0.6125 * np.mean(speeds**3)),
                *fit,
            )
        )
    assert_same_rows(
        jobs.wind_weibull_fit(spark, awkward_dir),
        [row for row in expected if row[1] >= 48],
    )


def compute_dense_network_index(daily_means: list[tuple]) -> list[tuple]:
    unknowns = list(
        {
            unknown
            for location_id, local_day, _ in daily_means
            for unknown in (location_id, local_day)
        }
    )
    equations = [
        [unknown in (location_id, local_day) for unknown in unknowns]
        for location_id, local_day, _ in daily_means
    ]
    for component in find_connected_components(
        unknowns, [row[:2] for row in daily_means]
    ):
        equations.append(
            [unknown in component and isinstance(unknown, int) for unknown in unknowns]
        )
    targets = [row[2] for row in daily_means] + [0] * (
        len(equations) - len(daily_means)
    )
    solution = dict(
        zip(
            unknowns,
            np.linalg.lstsq(np.array(equations, dtype=float), targets)[0].tolist(),
        )
    )
    means_by_day = group_by_first_column(row[1:] for row in daily_means)
    return [
        (local_day, len(values), float(np.mean(values)), solution[local_day])
        for local_day, values in means_by_day.items()
    ]


def test_network_index_matches_least_squares_solution(spark, awkward_dir):
    daily_means = fetch_reference_rows(
        awkward_dir, "complete_days", "location_id, local_day, mean"
    )
    assert_same_rows(
        jobs.network_temperature_index(spark, awkward_dir),
        compute_dense_network_index(daily_means),
        tolerance=1e-7,
    )


def test_network_index_converges_with_minimal_location_overlap(spark):
    rng = random.Random(11)
    daily_means = [
        (location_id, day(location_id + step), rng.uniform(-10, 10))
        for location_id in range(12)
        for step in (0, 1)
    ]
    rows = [
        make_reading(
            location_id,
            datetime.combine(local_day, datetime.min.time()) + step * HOUR,
            temperature_2m=mean,
        )
        for location_id, local_day, mean in daily_means
        for step in range(24)
    ]
    assert_same_rows(
        fit_network_index(make_landing_df(spark, rows)),
        compute_dense_network_index(daily_means),
        tolerance=1e-7,
    )
