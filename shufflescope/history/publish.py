"""Write the run tables as CSV with a header. Each method returns the written table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shufflescope.functions.labels import RUN_PREFIX
from shufflescope.history import reports
from shufflescope.history.applications import (
    filter_benchmark_runs,
    get_latest_applications,
)
from shufflescope.history.documents import decode_stage_lists, decode_stage_spills
from shufflescope.sources.csv_tables import write_and_reload_csv
from shufflescope.workspace import materialize


@dataclass(frozen=True)
class Report:
    """Write run tables to ``folder``, covering all runs or only the most recent N if ``latest`` is set."""

    folder: str
    latest: int | None = None
    prefix: str = RUN_PREFIX
    overwrite: bool = False

    def write_runtime(self, applications: DataFrame) -> DataFrame:
        """Write the runtime table to ``runtime/``, without filtering by name prefix."""
        return self._write(
            "runtime", reports.build_runtime_table(self._limited(applications))
        )

    def write_shuffle(
        self, applications: DataFrame, stage_lists: DataFrame
    ) -> DataFrame:
        """Write the shuffle table for benchmark runs to ``shuffle/``."""
        runs = self._limited(filter_benchmark_runs(applications, self.prefix))
        decoded_lists = decode_stage_lists(self._documents_of(runs, stage_lists))
        return self._write("shuffle", reports.build_shuffle_table(runs, decoded_lists))

    def write_spill(
        self, applications: DataFrame, stage_lists: DataFrame, stage_details: DataFrame
    ) -> DataFrame:
        """Write the spill table for benchmark runs to ``spill/`` and the excluded runs to ``spill_dropped/``."""
        runs = self._limited(filter_benchmark_runs(applications, self.prefix))
        decoded_lists = materialize(
            decode_stage_lists(self._documents_of(runs, stage_lists))
        )
        decoded_details = decode_stage_spills(self._documents_of(runs, stage_details))
        self._write(
            "spill_dropped", reports.find_runs_without_stages(runs, decoded_lists)
        )
        return self._write(
            "spill", reports.build_spill_table(runs, decoded_lists, decoded_details)
        )

    def _limited(self, applications: DataFrame) -> DataFrame:
        return (
            applications
            if self.latest is None
            else get_latest_applications(applications, self.latest)
        )

    def _documents_of(self, runs: DataFrame, documents: DataFrame) -> DataFrame:
        # When a limit is set, semi-join first so that only the selected runs' JSON is parsed.
        return (
            documents
            if self.latest is None
            else documents.join(runs, "app_id", "left_semi")
        )

    def _write(self, name: str, table: DataFrame) -> DataFrame:
        return write_and_reload_csv(table, f"{self.folder}/{name}", self.overwrite)
