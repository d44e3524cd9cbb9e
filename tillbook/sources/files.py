"""File system operations that DataFrame readers and writers do not provide."""

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# How long a lock remains valid after its holder's last heartbeat.
LEASE_SECONDS = 60


class Entry(NamedTuple):
    """A file or folder, with its size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    modified: int


class Folder:
    """A folder on any Hadoop file system. File names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at(".").getFileSystem(spark._jsc.hadoopConfiguration())
        self._lock_holder: int | None = None

    def has(self, name: str = ".") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._files.getFileStatus(self._at(name)).isFile()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the files and folders that match a glob."""
        return sorted(self._names(self._files.globStatus(self._at(pattern)), pattern))

    def entries(self, pattern: str = "*") -> list[Entry]:
        """Like :meth:`names`, but include sizes and modification times."""
        statuses = self._files.globStatus(self._at(pattern))
        matches = zip(self._names(statuses, pattern), statuses or [])
        return sorted(
            Entry(name, st.getLen(), st.getModificationTime()) for name, st in matches
        )

    def touch(self, name: str) -> None:
        """Create or overwrite an empty file, updating its modification time."""
        self._files.create(self._at(name), True).close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, creating parent folders. The destination must not exist."""
        destination, fs = self._at(new_name), self._files
        if not fs.exists(destination.getParent()):
            fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(self._at(name), destination):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named subfolder that readers ignore, and delete it on exit."""
        name = f"_staged-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        try:
            yield name
        finally:
            self._files.delete(self._at(name), True)

    @contextmanager
    def locked(self) -> Iterator[None]:
        """Acquire this folder's lock, blocking while another thread or application holds it.

        A writer creates a lock file, then deletes it and retries later if it finds another. The
        holder renews its lease with a heartbeat; a lock file is stale after ``LEASE_SECONDS``.
        """
        if self._lock_holder == threading.get_ident():
            yield
            return
        lock_file = f"_locks/{uuid.uuid4().hex}"
        released = threading.Event()
        while not self._claim(lock_file):
            time.sleep(random.uniform(0.02, 0.3))

        def renew_lease() -> None:
            while not released.wait(LEASE_SECONDS / 4):
                self.touch(lock_file)

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        self._lock_holder = threading.get_ident()
        try:
            yield
        finally:
            self._lock_holder = None
            released.set()
            heartbeat_thread.join()
            self._files.delete(self._at(lock_file), False)

    def _claim(self, lock_file: str) -> bool:
        self.touch(lock_file)
        lock_mtimes = {entry.name: entry.modified for entry in self.entries("_locks/*")}
        expiry_cutoff = lock_mtimes.pop(lock_file) - LEASE_SECONDS * 1000
        if all(mtime < expiry_cutoff for mtime in lock_mtimes.values()):
            return True
        self._files.delete(self._at(lock_file), False)
        return False

    def _names(self, statuses: object, pattern: str) -> list[str]:
        """Get names from a ``FileStatus`` array, via one string to avoid a Py4J call per file."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n\n")
        )
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in joined.split("\n\n")]

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
