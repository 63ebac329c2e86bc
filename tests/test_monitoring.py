import math

import numpy as np
import pytest
from pyspark.sql import Row

from openbell.jobs import reports
from openbell.jobs.monitoring import monitor
from openbell.plans import monitoring, sql
from openbell.sources.readers import read_table
from tests.helpers import query


def test_approximate_weekly_drift_is_within_error_bounds(spark, any_dir):
    drift_by_key = {
        row[:2]: row for row in monitoring.drift_weekly_approx(spark, any_dir).collect()
    }
    source_sql = {
        name: sql.build_statement(f"parts/{name}_values")
        for name in ("training", "request")
    }
    _, training_rows = query(
        any_dir,
        f"SELECT feature, list(x ORDER BY x) FROM ({source_sql['training']}) GROUP BY ALL",
    )
    _, weekly_rows = query(
        any_dir,
        f"""SELECT feature, week_start, list(x ORDER BY x) FROM ({source_sql["request"]})
            WHERE x IS NOT NULL GROUP BY ALL""",
    )
    assert len(drift_by_key) == len(weekly_rows)
    for feature, week_start, values in weekly_rows:
        row, n, baseline = (
            drift_by_key[feature, week_start],
            len(values),
            dict(training_rows)[feature],
        )
        points = baseline + values
        ecdfs = [
            np.searchsorted(sample, points, "right") / len(sample)
            for sample in (baseline, values)
        ]
        assert row.n == n
        assert row.ks == pytest.approx(np.abs(np.subtract(*ecdfs)).max(), abs=0.005)
        min_rank = max(math.floor(0.499 * n), 1)
        max_rank = min(math.ceil(0.501 * n) + 1, n)
        assert values[min_rank - 1] <= row.median_value <= values[max_rank - 1]


def test_monitoring_run_writes_tables_report_and_alerts(spark, messy_dir, tmp_path):
    summary = monitoring.monitoring_run(spark, messy_dir, str(tmp_path)).collect()
    html, gauges = (
        (tmp_path / name).read_text() for name in ("report.html", "metrics.prom")
    )
    alerts = spark.read.json(f"{tmp_path}/alerts").collect()
    for row in summary:
        assert (
            f"<td>{row.feature}</td><td>{row.drift_psi:.4f}</td><td>{row.skew_psi:.4f}"
            in html
        )
        assert (
            f'openbell_drift_psi{{feature="{row.feature}"}} {row.drift_psi}' in gauges
        )
        assert sum(alert.feature == row.feature for alert in alerts) == row.n_alerts > 0
    for table in ("histograms", "weekly"):
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == 3 * 5


def test_monitor_requires_features_in_both_sources(spark, messy_dir, tmp_path):
    table_names = ("daily_prices", "inference_log", "alert_rules")
    tables = [read_table(spark, messy_dir, name) for name in table_names]
    with pytest.raises(ValueError, match="the inference log lacks"):
        monitor(*tables, str(tmp_path), ["turnover"])


def test_html_report_escapes_feature_names():
    summary_row = Row(
        feature="<b>", drift_psi=None, skew_psi=0.5, missing_rate=0.0, n_alerts=1
    )
    assert (
        "Affected features: <strong>&lt;b&gt;</strong>"
        in reports.render_html_report([summary_row], [])
    )
