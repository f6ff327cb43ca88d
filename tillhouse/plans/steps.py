"""Run a load as numbered steps, with timing, failure reporting and resumable checkpoints."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

from pyspark import inheritable_thread_target

from tillhouse.runtime import timed
from tillhouse.sources import files
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Blocks until all earlier steps have finished, and raises if any of them failed.
WaitForTurn = Callable[[], object]
# Loads the named table, waits for earlier steps before committing, and returns metrics to log.
LoadFunction = Callable[[str, WaitForTurn], dict[str, int]]


class StepFailed(RuntimeError):
    """A load step failed. Earlier steps are committed; this and later tables are unchanged."""

    def __init__(self, layer: str, step: int, table: str, cause: Exception):
        super().__init__(f"{layer} step {step} ({table}) failed: {cause}")
        self.layer = layer
        self.step = step
        self.table = table


@dataclass(frozen=True)
class StepRunner:
    """Run the steps that load one layer.

    With a ``run_id``, each completed step writes a checkpoint file to its table's directory, and a
    rerun with the same id skips that step. Overwriting a table deletes its checkpoints, so they
    never refer to data that has been replaced. Use a new id whenever the feeds change.
    """

    warehouse: Warehouse
    layer: str
    run_id: str | None = None

    def run(
        self, tables: Iterable[str], load_fn: LoadFunction, first_step: int = 1
    ) -> list[dict[str, Any]]:
        """Write the tables concurrently, commit them in order, and return their log entries."""
        tables, futures = list(tables), list[Future]()
        self.warehouse.create_layer(self.layer)
        with ThreadPoolExecutor(len(tables)) as pool:
            for step, table in enumerate(tables, first_step):
                wait_for_turn = futures[-1].result if futures else lambda: None
                run_step = inheritable_thread_target(self.warehouse.spark)(
                    self._run_one
                )
                futures.append(
                    pool.submit(run_step, step, table, load_fn, wait_for_turn)
                )
        return [future.result() for future in futures]

    def _run_one(
        self, step: int, table: str, load_fn: LoadFunction, wait_for_turn: WaitForTurn
    ) -> dict[str, Any]:
        spark = self.warehouse.spark
        label = f"{self.layer} step {step} ({table})"
        checkpoint_path = self._receipt_path(step, table)
        if checkpoint_path and files.exists(spark, checkpoint_path):
            wait_for_turn()
            log.info("%s was finished earlier in run %s", label, self.run_id)
            return files.read_json(spark, checkpoint_path)
        try:
            with timed(label):
                metrics = load_fn(table, wait_for_turn)
        except Exception as error:
            wait_for_turn()
            failure = StepFailed(self.layer, step, table, error)
            log.error("%s", failure)
            raise failure from error
        log_entry = {"step": step, "table_name": table, **metrics, "status": "OK"}
        if checkpoint_path := self._receipt_path(step, table):
            files.write_json(spark, checkpoint_path, log_entry)
        return log_entry

    def _receipt_path(self, step: int, table: str) -> str | None:
        if self.run_id is None or not self.warehouse.has_table(self.layer, table):
            return None
        file_name = f"_run-{quote(self.run_id, safe='')}-step-{step}.json"
        return f"{self.warehouse.path(self.layer, table)}/{file_name}"
