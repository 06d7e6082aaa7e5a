"""A log of the daily job's tasks that keeps earlier runs."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.storage import TableStore

RUN_LOG_TABLE = "run_log"
WHOLE_RUN = "full_pipeline"
LOADS = ("ingest_transactions", "ingest_prices", "ingest_rates")
MODELS = ("staging", "snapshot", "marts")
TASKS = (*LOADS, *MODELS, "tests", "validation")
COMPLETED, FAILED, NOT_STARTED = "completed", "failed", "not started"
_SCHEMA = "run_number int, task_name string, status string, rows_loaded bigint, duration_seconds double"

T = TypeVar("T")


class RunLog:
    """Outcome, loaded rows and duration of each task of one run."""

    def __init__(self) -> None:
        self._began = time.monotonic()
        self._status = dict.fromkeys(TASKS, NOT_STARTED)
        self._seconds: dict[str, float] = {}
        self.rows_loaded: dict[str, int] = {}
        self.error: Exception | None = None

    def run(self, name: str, work: Callable[[], T]) -> T | None:
        """Do a task and note how it went. Its error is kept, the first one in ``error``; the result is then None."""
        began = time.monotonic()
        try:
            result = work()
            self._status[name] = COMPLETED
            return result
        except Exception as e:
            self.fail(name)
            self.error = self.error or e
            return None
        finally:
            self._seconds[name] = time.monotonic() - began

    def fail(self, name: str) -> None:
        """Mark a task that ran to its end, but whose outcome counts as a failure."""
        self._status[name] = FAILED

    def failed(self, *names: str) -> bool:
        return any(self._status[name] == FAILED for name in names or TASKS)

    def elapsed(self) -> float:
        return time.monotonic() - self._began

    def store(self, tables: TableStore) -> DataFrame:
        """Add this run to the stored log, under the number after the latest run's; return the log of all runs."""
        logged = tables.read_or_none(RUN_LOG_TABLE)
        number = 1 if logged is None else logged.agg(F.max("run_number")).first()[0] + 1
        rows = [(number, name, self._status[name], self.rows_loaded.get(name), self._seconds.get(name, 0.0)) for name in TASKS]
        rows.append((number, WHOLE_RUN, FAILED if self.failed() else COMPLETED, None, self.elapsed()))
        tables.change(RUN_LOG_TABLE, tables.spark.createDataFrame(rows, _SCHEMA).coalesce(1))
        return tables.read(RUN_LOG_TABLE)
