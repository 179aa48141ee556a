"""Tests for estimators and fitted models against exact results, error bounds and held-out baselines."""

import math
from random import Random
from statistics import fmean, stdev

import numpy as np
import pytest

from radiofleet.jobs.delay_model import fit_delay_model
from radiofleet.models.ack_model import build_command_examples, predict_command_ack
from radiofleet.models.clipping import clipped_delay_means
from radiofleet.models.interval_model import infer_run_interval
from radiofleet.models.link_profiles import cluster_link_profiles
from radiofleet.models.unusual_devices import flag_unusual_devices
from radiofleet.operators.delays import bootstrap_median_delay
from radiofleet.plans import experiments, fleet, logs
from radiofleet.plans.catalog import QUERIES
from radiofleet.plans.definitions import prepend_shared_views
from radiofleet.sources.results import SnapshotTable
from radiofleet.sources.tables import read_table
from tests.support.builders import (
    A,
    B,
    timestamp_at,
    make_dataframe,
    make_delay_log,
    make_frames,
    append_parquet_file,
    log,
    log_rows,
)
from tests.support.compare import assert_same_rows, query_duckdb

pytestmark = pytest.mark.usefixtures("side_by_side")


def sql(data_dir, statement):
    return query_duckdb(data_dir, prepend_shared_views(statement)).to_pandas()


def reference_clipped_stats(delays):
    retained, iterations = list(delays), 0
    while len(retained) > 1:
        mean, max_deviation = fmean(retained), 3 * stdev(retained)
        inliers = [delay for delay in retained if abs(delay - mean) <= max_deviation]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(delays),
        len(retained),
        iterations,
        fmean(retained) / 1000,
        min(retained) / 1000,
        max(retained) / 1000,
    )


@pytest.mark.parametrize(
    "tail_values", [100_000, 0], ids=["tails at hand", "cuts inside bands"]
)
def test_sigma_clipping_matches_reference_implementation(spark, tail_values):
    rng = Random(4)
    groups = {
        "heavy tails": [
            round(1_000_000 + rng.choice([-1, 1]) * 2000 * rng.paretovariate(2))
            for _ in range(300)
        ],
        "one value": [5],
        "constant": [7] * 20,
        "exactly three deviations": [0] * 17 + [-3000, 3000],
    }
    result = clipped_delay_means(
        make_delay_log(spark, groups), ["spreading_factor"], tail_values=tail_values
    )
    assert reference_clipped_stats(groups["heavy tails"])[2] > 2
    assert_same_rows(
        result.drop("sd_s"),
        [(name, *reference_clipped_stats(delays)) for name, delays in groups.items()],
    )


def test_bootstrap_interval_is_within_one_rank_of_monte_carlo_resampling(spark):
    rng = np.random.default_rng(0)
    groups = {
        str(n): [1000 * rank for rank in range(1, n + 1)]
        for n in (1, 2, 3, 8, 25, 100, 501)
    }
    for row in bootstrap_median_delay(
        make_delay_log(spark, groups), ["spreading_factor"]
    ).collect():
        medians = np.median(rng.integers(1, row.n + 1, (20_000, row.n)), axis=1)
        assert [row.ci_low_s, row.ci_high_s] == pytest.approx(
            np.percentile(medians, [2.5, 97.5]), abs=1
        )
        assert row.ci_low_s <= row.median_s == (row.n + 1) / 2 <= row.ci_high_s


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_quantiles_are_observed_delays_within_rank_error_bound(
    spark, data_dir
):
    delays = sql(
        data_dir, "SELECT CAST(make_timestamp(us) AS DATE) AS day, delay_ms FROM delays"
    )
    rows = logs.approx_delay_quantiles(spark, data_dir).collect()
    assert {row.day for row in rows} == {None, *delays.day}
    for row in rows:
        values = (
            delays.delay_ms
            if row.day is None
            else delays.delay_ms[delays.day == row.day]
        )
        assert row.n == len(values)
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ):
            ranks = np.flatnonzero(np.sort(values) == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.005 * row.n + 1


def test_active_device_estimates_are_close_to_exact_counts(spark, data_dir):
    exact = sql(
        data_dir,
        """
        SELECT DISTINCT day, count(*) OVER (PARTITION BY day) AS daily_devices,
               count(DISTINCT (network_id, device_id)) OVER (
                   ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS weekly_devices
        FROM (SELECT DISTINCT day, network_id, device_id FROM valid_frames)
        """,
    )
    estimates = fleet.approx_active_devices(spark, data_dir).toPandas()
    exact, estimates = (pdf.set_index("day").sort_index() for pdf in (exact, estimates))
    assert list(estimates.index) == list(exact.index)
    assert estimates.to_numpy() == pytest.approx(exact.to_numpy(), rel=0.02, abs=2)


@pytest.mark.parametrize(
    "conditions",
    [[(7, 60), (7, 120), (12, 60), (9, 180)], [(7, 60), (9, 60)], [(9, 60)]],
)
def test_delay_model_matches_least_squares_even_when_underdetermined(
    spark, tmp_path, conditions
):
    rng = Random(5)
    examples = [
        (run_id, rng.randint(1, 90_000))
        for run_id in range(len(conditions))
        for _ in range(3 + run_id)
    ]
    invalid_examples = [(0, 0), (0, -5), (98, 1000), (99, 1000)]
    acks = log_rows(
        [
            (0, "ACK", A, {"run_id": run_id, "end_to_end_delay_ms": ms})
            for run_id, ms in examples + invalid_examples
        ]
    )
    runs = [
        {"run_id": run_id, "run_sf": f"SF{sf}", "run_interval_s": interval}
        for run_id, (sf, interval) in [*enumerate(conditions), (98, (13, 60))]
    ]
    paths = append_parquet_file(
        tmp_path / "log", "message_log", acks
    ), append_parquet_file(tmp_path / "runs", "experiment_runs", runs)
    result = fit_delay_model(spark, *paths, str(tmp_path / "model"))

    features = np.array([[1, math.log(interval), sf] for sf, interval in conditions])
    coefficients, *_ = np.linalg.lstsq(
        features[[run_id for run_id, _ in examples]],
        [math.log(ms / 1000) for _, ms in examples],
    )
    expected = [
        (f"SF{sf}", interval, fitted)
        for (sf, interval), fitted in zip(conditions, np.exp(features @ coefficients))
    ]
    assert_same_rows(result.select("run_sf", "run_interval_s", "fitted_s"), expected)
    assert_same_rows(
        SnapshotTable(spark, str(tmp_path / "model")).read(), [coefficients]
    )


def test_ack_model_is_as_accurate_as_rssi_band_baseline_on_held_out_runs(
    spark, large_dir
):
    ground_truth = sql(
        large_dir,
        """
        SELECT command.log_id, if(isfinite(uplink.rssi), floor(uplink.rssi / 10), 999) AS band,
               coalesce(ack.us - command.us <= 60000000, false) AS answered
        FROM (SELECT * FROM log_rows WHERE message_type = 'COMMAND' AND NOT from_device AND success) AS command
        ASOF LEFT JOIN log_rows AS uplink
             ON uplink.run_id = command.run_id AND uplink.source_device_id = command.target_device_id
             AND uplink.us <= command.us
        ASOF LEFT JOIN (SELECT * FROM log_rows WHERE message_type = 'ACK') AS ack
             ON ack.run_id = command.run_id AND ack.source_device_id = command.target_device_id AND ack.us > command.us
        """,
    )
    predictions = (
        experiments.predict_command_ack(spark, large_dir)
        .toPandas()
        .merge(ground_truth, "outer", on="log_id")
    )
    assert (predictions.acked == predictions.answered).all()
    assert (predictions.held_out == (predictions.run_id % 5 == 0)).all()
    assert predictions.probability.between(0, 1).all()

    train = predictions[~predictions.held_out]
    test = predictions[predictions.held_out]
    baseline = test.band.map(train.groupby("band").acked.mean()).fillna(
        train.acked.mean()
    )
    assert ((test.probability - test.acked) ** 2).mean() <= 1.01 * (
        (baseline - test.acked) ** 2
    ).mean()


def test_ack_features_do_not_leak_future_data(spark, awkward_dir):
    full_log_df = read_table(spark, awkward_dir, "message_log")
    truncated_log_df = full_log_df.where(
        full_log_df.server_timestamp < timestamp_at(30_000).timestamp()
    )
    full_log_examples_df = build_command_examples(full_log_df).join(
        truncated_log_df, "log_id", "left_semi"
    )
    assert_same_rows(
        full_log_examples_df.drop("acked"),
        build_command_examples(truncated_log_df).drop("acked"),
    )


def test_ack_model_handles_constant_training_data(spark):
    command_fields = {"target_device_id": B}
    training_events = [(0, "COMMAND", "SERVER", command_fields), (60, "ACK", B)]
    result = predict_command_ack(
        log(
            spark,
            *training_events,
            (0, "COMMAND", "SERVER", command_fields | {"run_id": 5}),
        )
    )
    assert_same_rows(result, [(0, 1, False, True, 1.0), (2, 5, True, False, 1.0)])


def test_interval_model_beats_nearest_label_baseline_on_held_out_runs(spark, large_dir):
    gaps = sql(
        large_dir,
        """
        SELECT run_id, median(gap) AS gap
        FROM (SELECT run_id, (us - lag(us) OVER (PARTITION BY run_id, source_device_id ORDER BY us)) / 1e6 AS gap
              FROM log_rows WHERE message_type = 'KEEPALIVE')
        GROUP BY run_id
        """,
    )
    runs = (
        experiments.infer_run_interval(spark, large_dir)
        .toPandas()
        .merge(gaps, "left", on="run_id")
    )
    labels = sorted(set(runs[runs.role == "train"].run_interval_s))
    test = runs[runs.role == "test"]
    baseline = test.gap.fillna(0).map(
        lambda gap: min(labels, key=lambda label: abs(label - gap))
    )
    assert runs.predicted_interval_s.isin(labels).all()
    assert (test.predicted_interval_s == test.run_interval_s).mean() >= (
        baseline == test.run_interval_s
    ).mean() + 0.05


def test_inferred_intervals_come_only_from_training_labels(spark):
    gaps = {1: 66, 2: 66, 3: 126, 5: 186, 6: 120}
    keepalives = [
        (index * gap, "KEEPALIVE", A, {"run_id": run_id})
        for run_id, gap in gaps.items()
        for index in range(3)
    ]
    labels = {1: 60, 2: 60, 3: 120, 5: 180}
    run_rows = [
        {"run_id": run_id, "run_interval_s": label} for run_id, label in labels.items()
    ]
    runs_df = make_dataframe(spark, "experiment_runs", run_rows)
    result = infer_run_interval(
        log(spark, *keepalives, (0, "ACK", A, {"run_id": 7})), runs_df
    )
    expected = [
        (5, "test", 180, 120),
        (6, "unlabelled", None, 120),
        (7, "unlabelled", None, 60),
    ]
    assert_same_rows(result.where("role != 'train'"), expected)


def test_link_clusters_are_ordered_converged_and_tighter_than_rssi_terciles(
    spark, large_dir
):
    devices = (
        fleet.cluster_link_profiles(spark, large_dir)
        .toPandas()
        .sort_values("mean_rssi")
    )
    means = devices[["mean_rssi", "mean_snr"]]
    points = (means - means.mean()) / means.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(devices.cluster).mean()
    nearest_cluster = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2]
        and centroids.mean_rssi.is_monotonic_increasing
    )
    assert (nearest_cluster == devices.cluster).mean() >= 0.999
    assert compute_inertia(devices.cluster) <= compute_inertia(
        np.arange(len(points)) * 3 // len(points)
    )


@pytest.mark.parametrize(
    ("levels", "classes"),
    [
        ([-80.1] * 3, [0] * 3),
        ([-90.1, -70.1, -70.1], [0, 1, 1]),
        ([-99.0, -90.0, *[-70.0] * 7], [0, 1, *[2] * 7]),
    ],
)
def test_link_cluster_count_drops_only_with_too_few_distinct_points(
    spark, levels, classes
):
    events = [
        (0, f"node-{index}", "01", {"rssi": rssi, "snr": 5.1})
        for index, rssi in enumerate(levels)
    ]
    result = cluster_link_profiles(make_frames(spark, *events), min_frames=1)
    assert [row.cluster for row in result.orderBy("device_id").collect()] == classes


def test_injected_anomalies_are_flagged_with_the_anomalous_feature(spark):
    rng = Random(6)

    def generate_traffic(device, interval=60, payload="01", rssi=-85, count=40):
        signals = (
            {"rssi": rng.gauss(rssi, 3), "snr": rng.gauss(8, 1)} for _ in range(count)
        )
        return [
            (index * interval + rng.random(), device, payload, signal)
            for index, signal in enumerate(signals)
        ]

    events = [
        event for index in range(40) for event in generate_traffic(f"normal-{index}")
    ]
    events += (
        generate_traffic("hasty", interval=5)
        + generate_traffic("bossy", payload="0300a1")
        + generate_traffic("faint", rssi=-125)
    )
    events += generate_traffic("barely heard", rssi=-125, count=3)
    devices = {device for _, device, *_ in events}
    device_rows = [
        {"network_id": "net", "device_id": device, "poll_interval_s": 60}
        for device in devices
    ]
    result = flag_unusual_devices(
        make_frames(spark, *events), make_dataframe(spark, "fleet_devices", device_rows)
    ).collect()

    assert len(result) == 44
    flagged = {row.device_id: row.trait for row in result if row.unusual}
    assert flagged == {
        "hasty": "interval_ratio",
        "bossy": "command_share",
        "faint": "rssi_mean",
    }
    assert all(row.trait in row.unusual_traits for row in result if row.unusual)


def test_device_with_too_few_frames_has_null_anomaly_score_and_flag(spark):
    frames_df = make_frames(spark, *((second, A, "01") for second in range(5)))
    result = flag_unusual_devices(frames_df, make_dataframe(spark, "fleet_devices", []))
    assert_same_rows(
        result.select("device_id", "frames", "score", "unusual"), [(A, 5, None, None)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "clipped_delay_means",
        "fit_delay_model",
        "predict_command_ack",
        "infer_run_interval",
        "cluster_link_profiles",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
