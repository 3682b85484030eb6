"""Tests that approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right

from tableguard.reports import history
from tests.support import run_duckdb


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_duckdb(
        data_dir,
        """
        SELECT coalesce(month, 'all'), count(DISTINCT commit_id), count(DISTINCT statement)
        FROM (SELECT *, strftime(logged_at, '%Y-%m') AS month FROM audit_log WHERE action = 'EXECUTE')
        GROUP BY ROLLUP (month)
        """,
    )
    estimates = history.approx_audit_distincts(spark, data_dir).collect()
    for (period, *counts), (estimated_period, *estimated_counts) in zip(
        sorted(exact), sorted(estimates), strict=True
    ):
        assert period == estimated_period
        assert all(
            abs(estimate - count) <= max(2, count / 20)
            for estimate, count in zip(estimated_counts, counts)
        )


def test_duration_quantile_rank_error_is_within_one_percent(spark, data_dir):
    _, exact = run_duckdb(
        data_dir,
        """
        SELECT upper(regexp_extract(statement, '^[A-Za-z]*')), list(duration ORDER BY duration)
        FROM (
            SELECT statement, (epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER run) // 1000 AS duration
            FROM (SELECT DISTINCT * FROM audit_log WHERE action = 'EXECUTE')
            WINDOW run AS (PARTITION BY schema_name, commit_id ORDER BY logged_at, statement, status)
            QUALIFY lag(status) OVER run <> 'FAILED')
        GROUP BY 1
        """,
    )
    estimates = history.approx_statement_durations(spark, data_dir).collect()
    for (verb, durations), row in zip(sorted(exact), sorted(estimates), strict=True):
        assert (row.verb, row.n_timed) == (verb, len(durations))
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            ranks = range(
                bisect_left(durations, estimate) + 1,
                bisect_right(durations, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * row.n_timed) <= row.n_timed / 100 + 1
                for rank in ranks
            )
