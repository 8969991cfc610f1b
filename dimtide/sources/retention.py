"""Reclaim storage from superseded writes during a long-running job."""

from collections.abc import Callable, Iterable
from datetime import timedelta
from threading import Lock
from time import monotonic

from pyspark.sql import SparkSession

from dimtide.sources.files import SharedPath


class RetentionPolicy:
    """Deletes folders written by this process once no table has referenced them for ``period``.

    Deletion candidates never come from a warehouse listing or its metadata, so externally
    registered data and writes by other or earlier processes are never deleted. The period must
    exceed the longest run or query, since these keep reading the folders they started with.
    """

    def __init__(self, spark: SparkSession, period: timedelta):
        if period <= timedelta(0):
            raise ValueError("the retention period must be positive")
        self._spark = spark
        self._seconds = period.total_seconds()
        self._unused_since: dict[str, float | None] = {}
        self._lock = Lock()

    def watch(self, folders: Iterable[str]) -> None:
        """Track the folders written by a transaction after it commits or fails."""
        with self._lock:
            self._unused_since.update(dict.fromkeys(folders))

    def sweep(self, get_referenced_folders: Callable[[], set[str]]) -> None:
        """Record newly unreferenced folders and delete those past the retention period."""
        with self._lock:
            # Fetch under the lock so a concurrently committed folder is not seen as unreferenced.
            referenced, now = get_referenced_folders(), monotonic()
            referenced = referenced | {
                folder.rpartition("/")[0] for folder in referenced
            }
            for folder, unused_since in list(self._unused_since.items()):
                if folder in referenced:
                    self._unused_since[folder] = None
                elif unused_since is None:
                    self._unused_since[folder] = now
                elif now - unused_since >= self._seconds:
                    del self._unused_since[folder]
                    SharedPath(self._spark, folder).remove()
