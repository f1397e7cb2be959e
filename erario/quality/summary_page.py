"""Render the quality summary as a self-contained HTML page."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from html import escape

from erario.quality.rules import CRITERIA, PASS_SCORE

_STYLE = """
body { font-family: system-ui, sans-serif; margin: 2rem; }
table { border-collapse: collapse; margin-bottom: 1.5rem; }
th, td { border-bottom: 1px solid #ccc; padding: 0.3rem 0.7rem; text-align: left; }
.number { text-align: right; font-variant-numeric: tabular-nums; }
.low { color: #b00020; font-weight: bold; }
"""


def _render_cell(value: str | int | float | None) -> str:
    if isinstance(value, float):
        return (
            f'<td class="number{" low" if value < PASS_SCORE else ""}">{value:.1f}</td>'
        )
    if isinstance(value, int):
        return f'<td class="number">{value:,}</td>'
    return f"<td>{escape(value or '')}</td>"


def _table(headers: Sequence[str], rows: Iterable[Sequence]) -> str:
    lines = ["".join(f"<th>{escape(header)}</th>" for header in headers)]
    lines += ["".join(map(_render_cell, row)) for row in rows]
    return "<table>\n" + "".join(f"<tr>{line}</tr>\n" for line in lines) + "</table>"


def render_summary(summary: dict, reports: Sequence[dict]) -> str:
    """Render all table scores as HTML, followed by every check below the passing score."""
    scores_html = _table(
        ["table", "result", "rows", "columns", "overall", *CRITERIA],
        (
            [
                table["table_name"],
                "passed" if table["passed"] else "failed",
                table["row_count"],
                table["column_count"],
                table["overall_score"],
                *[table["scores"][criterion] for criterion in CRITERIA],
            ]
            for table in summary["tables"]
        ),
    )
    failure_rows = []
    for report in reports:
        for criterion in report["criteria"]:
            row_prefix = [report["table_name"], criterion["criterion"]]
            if "error" in criterion:
                failure_rows.append(
                    [*row_prefix, None, criterion["error"], None, None, 0.0]
                )
            failed_checks = [
                check for check in criterion["details"] if check["score"] < PASS_SCORE
            ]
            failure_rows += [[*row_prefix, *check.values()] for check in failed_checks]
    return f"""<!DOCTYPE html>
<html lang="en">
<head><meta charset="utf-8"><title>Data quality</title><style>{_STYLE}</style></head>
<body>
<h1>Data quality</h1>
<p>{summary["tables_passed"]} tables passed and {summary["tables_failed"]} failed, with an average
score of {summary["average_score"]:.1f}. Profiled at {escape(summary["profiled_at"])}.</p>
{scores_html}
<h2>Checks below {PASS_SCORE}</h2>
{_table(["table", "criterion", "column", "check", "checked", "ok", "score"], failure_rows)}
</body>
</html>
"""
