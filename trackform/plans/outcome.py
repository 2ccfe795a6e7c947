"""The result of a job: its main output table and its report of metrics."""

import json
import logging
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from trackform.sources import storage

log = logging.getLogger("trackform")


class JobResult(NamedTuple):
    table: DataFrame
    report: Mapping[str, Any]


def write_job_report(
    job: str, output: str, table: DataFrame, **report: Any
) -> JobResult:
    """Log the report and write it to ``<output>/<job>_report.json``."""
    log.info("%s: %s", job, json.dumps(report))
    report_json = json.dumps(report, indent=2) + "\n"
    storage.write_text(table.sparkSession, f"{output}/{job}_report.json", report_json)
    return JobResult(table, report)
