"""Task completion tracking, so an interrupted job can resume where it left off."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import SparkSession

from leadlake.session import run_concurrently
from leadlake.sources.files import read_text, write_text

log = logging.getLogger(__name__)


class TaskLedger:
    """Track progress with one marker file per task, which records the run label and status.

    A task is marked open before its output is modified, so partial output, or output since
    overwritten by a run with a different label, is never treated as finished.
    """

    def __init__(self, spark: SparkSession, folder: str, label: str):
        self._spark = spark
        self._folder = f"{folder}/_progress"
        self._label = label

    def is_finished(self, task_name: str) -> bool:
        """Return whether the task was completed by a run with this label."""
        return (
            read_text(self._spark, f"{self._folder}/{task_name}")
            == f"{self._label}: finished"
        )

    def reopen(self, task_name: str) -> None:
        """Mark the task as open before its output is modified."""
        write_text(self._spark, f"{self._folder}/{task_name}", f"{self._label}: open")

    def finish(self, task_name: str) -> None:
        """Mark the task as finished."""
        write_text(
            self._spark, f"{self._folder}/{task_name}", f"{self._label}: finished"
        )

    def resume(self, *steps: Mapping[str, Callable[[], object]]) -> None:
        """Run the steps sequentially, and the tasks within each step concurrently.

        An incomplete run resumes from its first unfinished task. If the previous run completed,
        all tasks are rerun. A task failure is logged and re-raised, and no later step starts.
        """
        pending_steps = list(steps)
        for index, step in enumerate(steps):
            unfinished_tasks = {
                name: task for name, task in step.items() if not self.is_finished(name)
            }
            if unfinished_tasks:
                pending_steps = [unfinished_tasks, *steps[index + 1 :]]
                break
        for step in pending_steps:
            for name in step:
                self.reopen(name)
        for step in pending_steps:
            run_concurrently(
                self._spark, *(partial(self._run, *task) for task in step.items())
            )

    def _run(self, task_name: str, task: Callable[[], object]) -> None:
        try:
            task()
        except Exception:
            log.exception("%s: task %s failed", self._label, task_name)
            raise
        self.finish(task_name)
        log.info("%s: task %s finished", self._label, task_name)
