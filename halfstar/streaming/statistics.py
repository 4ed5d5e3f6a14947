"""Incrementally update the statistics report as raw ratings files arrive."""

from typing import Self

from pyspark.sql import DataFrame

from halfstar.operators.statistics.means import (
    compute_entity_totals,
    profile_from_totals,
    build_profile_record,
)
from halfstar.sources.rating_files import get_valid_ratings, get_rejected_lines
from halfstar.sources.reports import write_report
from halfstar.streaming.job import StreamJob


class RatingStatistics(StreamJob):
    """Maintains rating counts and sums per user and per item, and writes a JSON report to `report_path` after each batch."""

    TABLES = {"totals": ["entity", "entity_id"]}

    @property
    def report_path(self) -> str:
        """The path to pass to `read_report` to load the latest report."""
        return f"{self.output_dir}/report"

    def start(self, lines: DataFrame) -> Self:
        """Start consuming parsed lines from `read_line_stream`."""
        self._set_aside(get_rejected_lines(lines), "quarantine")
        return self._run(compute_entity_totals(get_valid_ratings(lines)), "update")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.commit(batch_id, totals=batch)
        write_report(build_profile_record(self.result()), self.report_path)

    def result(self) -> DataFrame:
        return profile_from_totals(self.tables.read("totals"))

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file, raw text and status."""
        return self._side_table("quarantine")
