"""Latency statistics on the published benchmark samples: means, deviations, intervals,
quantiles and pooled t-tests must reproduce the published figures."""

from __future__ import annotations

import pytest
from ridgeline.operators.stats import fastest, mean_ci, mean_stddev, trim_outliers, ttest_ind

# End-to-end latencies in seconds per size group and stack (121 published samples).
SAMPLES = {
    ("1gb", "duckdb"): "140.075 140.151 140.471 140.532 140.716 140.745 140.825 140.913 141.056 141.11 141.193 141.56 141.635 141.753 144.229 147.236 148.429 149.406 151.722 153.422 153.486 155.176 156.22 156.324 156.467 157.07 157.596 159.864 169.363 177.191",
    ("1gb", "spark"): "28.595 28.63 28.701 29.121 29.753 29.957 30.502 30.533 30.646 30.767 30.824 30.882 30.919 31.105 31.121 31.387 31.394 31.543 32.064 32.134 32.29 32.347 33.023 33.224 33.673 33.788 34.185 34.357 34.55 34.768",
    ("10gb", "duckdb"): "65.332 65.351 65.413 65.892 66.274 66.29 66.539 66.935 66.953 67.045 68.052 68.214 68.24 68.663 68.756 68.988 69.253 69.329 70.005 70.047 70.928 71.62 72.782 72.799 74.937 75.074 75.475 78.76 79.819 81.107 83.973",
    ("10gb", "spark"): "170.571 172.447 173.564 174.878 178.907 179.506 183.61 185.181 188.892 191.57 203.267 203.671 207.201 213.328 214.665 220.396 221.578 226.928 227.58 227.65 228.312 228.614 230.759 234.127 242.483 248.208 249.029 252.696 257.513 257.823",
}
BY = ["dataset_group", "stack"]


@pytest.fixture(scope="module")
def latencies(spark):
    data = [(g, s, float(x)) for (g, s), xs in SAMPLES.items() for x in xs.split()]
    return spark.createDataFrame(data, "dataset_group string, stack string, latency_total_s double")


def by_group(df):
    return {(r["dataset_group"], r["stack"]): r for r in df.collect()}


def test_mean_and_sample_deviation(latencies):
    got = by_group(mean_stddev(latencies, "latency_total_s", BY))
    assert got[("1gb", "spark")]["n"] == 30
    assert got[("10gb", "duckdb")]["n"] == 31
    assert got[("1gb", "duckdb")]["mean"] == pytest.approx(148.865, abs=1e-3)
    assert got[("1gb", "spark")]["stddev"] == pytest.approx(1.789, abs=1e-3)
    assert got[("10gb", "spark")]["stddev"] == pytest.approx(27.913, abs=1e-3)


def test_t_intervals(latencies):
    got = by_group(mean_ci(latencies, "latency_total_s", BY))
    assert got[("1gb", "spark")]["ci_low"] == pytest.approx(30.891, abs=1e-3)
    assert got[("1gb", "spark")]["ci_high"] == pytest.approx(32.228, abs=1e-3)
    assert got[("10gb", "spark")]["ci_low"] == pytest.approx(202.742, abs=1e-3)
    assert got[("1gb", "duckdb")]["t_crit"] == pytest.approx(2.045229642, abs=1e-8)


def test_t_quantile_for_one_degree_of_freedom(spark):
    one = spark.createDataFrame([("g", "s", 1.0), ("g", "s", 3.0)], "dataset_group string, stack string, latency_total_s double")
    r = mean_ci(one, "latency_total_s", BY).first()
    assert r["t_crit"] == pytest.approx(12.706204736, abs=1e-8)


def test_single_sample_has_no_interval(spark):
    one = spark.createDataFrame([("g", "s", 1.0)], "dataset_group string, stack string, latency_total_s double")
    r = mean_ci(one, "latency_total_s", BY).first()
    assert (r["n"], r["stddev"], r["t_crit"], r["ci_low"]) == (1, None, None, None)


def test_pooled_t_test(latencies):
    got = {r["dataset_group"]: r for r in ttest_ind(latencies, "latency_total_s", "stack", "duckdb", "spark", ["dataset_group"]).collect()}
    assert got["1gb"]["t"] == pytest.approx(65.959369, abs=1e-5)
    assert got["1gb"]["dof"] == 58
    assert got["1gb"]["p_value"] == pytest.approx(2.99e-56, rel=1e-2)
    assert got["10gb"]["t"] == pytest.approx(-27.986673, abs=1e-5)
    assert got["10gb"]["p_value"] == pytest.approx(9.32e-36, rel=1e-2)
    assert got["10gb"]["significant"] is True


def test_fastest_stack_per_size(latencies):
    got = {r["dataset_group"]: r["fastest_stack"] for r in fastest(mean_stddev(latencies, "latency_total_s", BY), ["dataset_group"]).collect()}
    assert got == {"1gb": "spark", "10gb": "duckdb"}


def test_outlier_trimming_matches_a_plain_loop(latencies):
    import statistics

    got = by_group(trim_outliers(latencies, "latency_total_s", BY))
    for key, text in SAMPLES.items():
        xs = [float(x) for x in text.split()]
        rounds = 0
        while len(xs) >= 3:
            m, s = statistics.mean(xs), statistics.stdev(xs)
            kept = [x for x in xs if abs(x - m) <= 3 * s]
            if len(kept) == len(xs):
                break
            xs, rounds = kept, rounds + 1
        assert got[key]["n_kept"] == len(xs)
        assert got[key]["rounds"] == rounds
        assert got[key]["mean"] == pytest.approx(statistics.mean(xs))
