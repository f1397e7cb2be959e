"""Quality reports: one JSON document per table, plus an overall summary."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from statistics import fmean

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, map_from_arrays

from erario.quality import checks
from erario.quality.rules import CRITERIA, PASS_SCORE
from erario.quality.summary_page import render_summary
from erario.sources import files
from erario.sources.tables import Tables, run_concurrently

log = logging.getLogger(__name__)

_REPORT_SUFFIX = "_quality.json"
SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)
_REPORT_SCHEMA = """
    table_name string, run int, profiled_at string, row_count bigint, column_count int,
    overall_score double, passed boolean,
    criteria array<struct<criterion string, checks int, checks_passed int, score double>>
"""


def summarize_error(error: Exception) -> str:
    return str(error).strip().partition("\n")[0]


def _build_criterion_report(criterion: str, results: list[dict]) -> dict:
    fields = ("column_name", "check_name", "total", "ok", "score")
    criterion_rows = [row for row in results if row["criterion"] == criterion]
    criterion_rows.sort(
        key=lambda row: (row["score"], row["column_name"] or "", row["check_name"])
    )
    details = [{field: row[field] for field in fields} for row in criterion_rows]
    scores = [check["score"] for check in details]
    return {
        "criterion": criterion,
        "checks": len(scores),
        "checks_passed": sum(score >= PASS_SCORE for score in scores),
        "score": fmean(scores) if scores else 100.0,
        "details": details,
    }


def _score_criteria(name: str, df: DataFrame, criteria: tuple[str, ...]) -> list[dict]:
    """Score the criteria in one query. On error, retry each separately; any that fail score 0."""
    try:
        # Safe to collect: one row per column and rule, regardless of table size.
        results = [
            row.asDict()
            for row in checks.run_scored_checks({name: df}, criteria).collect()
        ]
    except SPARK_JOB_ERRORS as error:
        if len(criteria) > 1:
            return [
                _score_criteria(name, df, (criterion,))[0] for criterion in criteria
            ]
        reason = summarize_error(error)
        log.warning("The %s of %s could not be measured: %s", criteria[0], name, reason)
        return [
            {**_build_criterion_report(criteria[0], []), "score": 0.0, "error": reason}
        ]
    return [_build_criterion_report(criterion, results) for criterion in criteria]


def build_table_report(name: str, df: DataFrame) -> dict:
    """Build a table's report: eight criterion scores, each with its checks sorted worst first."""
    criteria = _score_criteria(name, df, CRITERIA)
    overall_score = fmean(criterion["score"] for criterion in criteria)
    totals = [
        check["total"] for criterion in criteria for check in criterion["details"]
    ]
    return {
        "table_name": name,
        "profiled_at": files.get_timestamp(),
        "row_count": max(totals, default=None),
        "column_count": len(df.columns),
        "overall_score": overall_score,
        "passed": overall_score >= PASS_SCORE,
        "criteria": criteria,
    }


def _build_summary(reports: list[dict]) -> dict:
    fields = ("table_name", "row_count", "column_count", "overall_score", "passed")
    passed_count = sum(report["passed"] for report in reports)
    return {
        "profiled_at": files.get_timestamp(),
        "average_score": (
            fmean(report["overall_score"] for report in reports) if reports else 0.0
        ),
        "tables_passed": passed_count,
        "tables_failed": len(reports) - passed_count,
        "tables": [
            {
                **{field: report[field] for field in fields},
                "scores": {
                    entry["criterion"]: entry["score"] for entry in report["criteria"]
                },
            }
            for report in reports
        ],
    }


class QualityReports:
    """Reads and writes the quality reports in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def finished(self) -> list[str]:
        """Return the names of the tables that have a report."""
        report_files = files.find_paths(self.spark, self.folder, f"*{_REPORT_SUFFIX}")
        return [name.removesuffix(_REPORT_SUFFIX) for name in report_files]

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}{_REPORT_SUFFIX}"

    def profile(
        self,
        tables: Tables,
        *,
        skip_existing: bool = False,
        inputs: Mapping[str, str] | None = None,
    ) -> list[str]:
        """Write a report per table and then the summary; return the tables that were profiled.

        Each report is written as soon as it is ready, so ``skip_existing`` can resume an
        interrupted run. ``inputs`` optionally identifies each table's input data. Reports built
        from different inputs are stale and always recomputed, as are those with a criterion error.
        """
        inputs = inputs or {}
        reports = {
            name: files.read_json(self.spark, self.path(name))
            for name in self.finished()
        }
        run = 1 + max((report["run"] for report in reports.values()), default=0)
        up_to_date = [
            name
            for name, report in reports.items()
            if inputs.get(name) in (None, report["inputs"])
            and not any("error" in criterion for criterion in report["criteria"])
        ]
        pending = [
            name for name in tables if not (skip_existing and name in up_to_date)
        ]

        def write_report(name: str) -> dict:
            report = {
                "run": run,
                "inputs": inputs.get(name),
                **build_table_report(name, tables[name]),
            }
            files.write_json(self.spark, self.path(name), report)
            return report

        reports.update(
            zip(pending, run_concurrently(self.spark, write_report, pending))
        )
        sorted_reports = [reports[name] for name in sorted(reports)]
        summary = _build_summary(sorted_reports)
        files.write_json(self.spark, f"{self.folder}/summary.json", summary)
        page = render_summary(summary, sorted_reports)
        files.write_text(self.spark, f"{self.folder}/summary.html", page)
        return pending

    def read(self) -> DataFrame:
        """Read the stored reports, one row per table."""
        paths = list(map(self.path, self.finished()))
        return self.spark.read.json(paths, _REPORT_SCHEMA, multiLine=True)

    def scores(self) -> DataFrame:
        """Return scores in long format: one row per table and criterion."""
        return self.read().selectExpr(
            "table_name", "inline(criteria)", "overall_score", "passed"
        )

    def score_sheet(self) -> DataFrame:
        """Return scores in wide format: one row per table and one column per criterion."""
        scores = map_from_arrays("criteria.criterion", "criteria.score")
        return (
            self.read()
            .withColumns({name: scores[name] for name in CRITERIA})
            .drop("criteria")
        )

    def summary(self) -> DataFrame:
        """Aggregate table scores per criterion, with an ``overall`` row for the overall scores."""
        reports = self.read()
        overall = reports.selectExpr("'overall' AS criterion", "overall_score AS score")
        scores = (
            reports.selectExpr("inline(criteria)")
            .select("criterion", "score")
            .union(overall)
        )
        return scores.groupBy("criterion").agg(
            avg("score").alias("avg_score"),
            F.min("score").alias("min_score"),
            count_if(col("score") >= PASS_SCORE).cast("int").alias("tables_passed"),
            count_if(col("score") < PASS_SCORE).cast("int").alias("tables_failed"),
        )
