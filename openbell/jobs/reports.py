"""Render monitoring metrics as an HTML report and in Prometheus text format."""

import json
from collections.abc import Sequence
from html import escape

from pyspark.sql import Row

_SUMMARY_COLUMNS = {
    "feature": "Feature",
    "drift_psi": "Drift from training (PSI)",
    "skew_psi": "Largest weekly shift (PSI)",
    "missing_rate": "Missing rate",
    "n_alerts": "Alerts",
}
_WEEKLY_COLUMNS = {
    "week_start": "Week",
    "n_rows": "Requests",
    "psi": "Drift from training (PSI)",
    "psi_previous": "Shift from the week before (PSI)",
    "missing_rate": "Missing rate",
}
_PAGE = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>Feature monitoring</title>
<style>
body {{ font-family: sans-serif; margin: 2em; }}
table {{ border-collapse: collapse; font-variant-numeric: tabular-nums; }}
th, td {{ padding: 0.3em 0.8em; border-bottom: 1px solid #ccc; text-align: right; }}
th:first-child, td:first-child {{ text-align: left; }}
</style>
</head>
<body>
<h1>Feature monitoring</h1>
<p>Affected features: <strong>{affected}</strong></p>
{sections}
</body>
</html>
"""


def render_html_report(summary_rows: Sequence[Row], weekly_rows: Sequence[Row]) -> str:
    """Render an HTML page listing the features with alerts and all summary and weekly metrics."""
    features = sorted(summary_rows, key=lambda row: (-row.n_alerts, row.feature))
    sections = [_table(features, _SUMMARY_COLUMNS)]
    for feature in features:
        weeks = [week for week in weekly_rows if week.feature == feature.feature]
        sections.append(f"<h2>{escape(feature.feature)}</h2>")
        sections.append(
            _table(sorted(weeks, key=lambda week: week.week_start), _WEEKLY_COLUMNS)
        )
    affected = ", ".join(row.feature for row in features if row.n_alerts) or "none"
    return _PAGE.format(affected=escape(affected), sections="\n".join(sections))


def render_prometheus_metrics(summary_rows: Sequence[Row]) -> str:
    """Render one gauge per metric and feature in the Prometheus text exposition format."""
    lines = []
    for name in list(_SUMMARY_COLUMNS)[1:]:
        lines.append(f"# TYPE openbell_{name} gauge")
        lines += [
            f"openbell_{name}{{feature={json.dumps(row.feature, ensure_ascii=False)}}} {row[name]}"
            for row in summary_rows
            if row[name] is not None
        ]
    return "\n".join(lines) + "\n"


def _table(rows: Sequence[Row], columns: dict[str, str]) -> str:
    header = "".join(f"<th>{title}</th>" for title in columns.values())
    body = (
        "".join(f"<td>{_format_cell(row[name])}</td>" for name in columns)
        for row in rows
    )
    return (
        "<table>\n"
        + "".join(f"<tr>{cells}</tr>\n" for cells in (header, *body))
        + "</table>"
    )


def _format_cell(value: object) -> str:
    if value is None:
        return "n/a"
    return f"{value:.4f}" if isinstance(value, float) else escape(str(value))
