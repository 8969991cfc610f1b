"""Task orchestration and scheduling."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target

from dimtide.jobs.runs import Run, log_next_runs
from dimtide.jobs.tasks import Task
from dimtide.sources.warehouse import Snapshot, Warehouse


def _suspension_key(task_name: str) -> str:
    return f"{task_name} is suspended"


def is_suspended(snapshot: Snapshot, task_name: str) -> bool:
    return snapshot.mark(_suspension_key(task_name), False)


def set_suspended(warehouse: Warehouse, task_name: str, suspended: bool) -> None:
    """Suspend or resume a task in every flow on this warehouse. Its pending input is retained."""
    with warehouse.transaction() as transaction:
        transaction.set_mark(_suspension_key(task_name), suspended)
    if suspended:
        log_next_runs(warehouse, [task_name], None)


def get_task_status(snapshot: Snapshot) -> dict[str, dict[str, object]]:
    """Return each registered task's suspension status and number of unconsumed writes."""
    return {
        task: {
            "suspended": is_suspended(snapshot, task),
            "behind": len(snapshot.unread(source, task)),
        }
        for source in snapshot.state.tables
        for task in snapshot.readers(source)
    }


class Flow:
    """A group of task chains. Tasks within a chain run sequentially; chains run concurrently.

    Each task commits independently and consumes only unprocessed input, so rerunning an
    interrupted flow completes only the unfinished tasks.
    """

    def __init__(self, *chains: Sequence[Task]):
        self.chains = chains

    @property
    def tasks(self) -> list[Task]:
        return [task for chain in self.chains for task in chain]

    def install(self, warehouse: Warehouse) -> None:
        """Set up all tasks atomically, so that none clears input that another has not consumed."""
        snapshot = warehouse.snapshot()
        if all(task.name in snapshot.readers(task.source) for task in self.tasks):
            return
        with warehouse.transaction() as transaction:
            for task in self.tasks:
                task.install(transaction)

    def run(self, warehouse: Warehouse, run_time: datetime) -> list[Run]:
        """Run all active tasks. A failure stops its chain and is raised after all chains finish."""
        self.install(warehouse)
        snapshot = warehouse.snapshot()

        def run_chain(chain: Sequence[Task]) -> list[Run]:
            active = [task for task in chain if not is_suspended(snapshot, task.name)]
            return [task.run(warehouse, run_time) for task in active]

        with ThreadPoolExecutor(len(self.chains)) as pool:
            with_session = inheritable_thread_target(warehouse.spark)
            futures = [
                pool.submit(with_session(run_chain), chain) for chain in self.chains
            ]
        return [result for future in futures for result in future.result()]


@dataclass(frozen=True)
class Schedule:
    """A flow scheduled at every ``interval`` boundary. The caller triggers runs via :meth:`tick`.

    The run log records the next scheduled run of each task that is not suspended.
    """

    warehouse: Warehouse
    flow: Flow
    interval: timedelta

    def tick(self, now: datetime) -> list[Run]:
        """Run the flow and schedule its next runs, even if it fails."""
        try:
            return self.flow.run(self.warehouse, now)
        finally:
            snapshot = self.warehouse.snapshot()
            active = [
                task.name
                for task in self.flow.tasks
                if not is_suspended(snapshot, task.name)
            ]
            log_next_runs(self.warehouse, active, self._due_after(now))

    def suspend(self, task_name: str) -> None:
        set_suspended(self.warehouse, self._known(task_name), True)

    def resume(self, task_name: str, now: datetime) -> None:
        set_suspended(self.warehouse, self._known(task_name), False)
        log_next_runs(self.warehouse, [task_name], self._due_after(now))

    def _due_after(self, now: datetime) -> datetime:
        return now + self.interval - (now - datetime(1970, 1, 1)) % self.interval

    def _known(self, task_name: str) -> str:
        if all(task.name != task_name for task in self.flow.tasks):
            raise ValueError(f"the flow has no task named {task_name}")
        return task_name
