"""Marker files that let a multi-step job resume after an interruption."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from tillbook.sources.files import Folder

logger = logging.getLogger(__name__)


class Progress:
    """Tracks the completed steps of the latest run recorded under ``path``.

    Markers are never removed: each new run gets the next numbered subfolder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        run_numbers = (
            int(name.removeprefix("run-")) for name in self._folder.names("run-*")
        )
        self.run = max(run_numbers, default=1)

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Call ``action`` unless this run has already completed ``step``.

        The marker is written afterwards, so ``action`` must be safe to retry if interrupted.
        """
        if self._folder.has(self._marker(step)):
            logger.info("%s is finished already", step)
        else:
            action()
            self._folder.touch(self._marker(step))

    def finish(self) -> None:
        self._folder.touch(self._marker("finished"))

    def start_over_if_finished(self) -> None:
        """Start a new run if the latest one finished. An unfinished run is always resumed."""
        if self._folder.has(self._marker("finished")):
            self.run += 1
            self._folder.touch(self._marker("started"))

    def _marker(self, step: str) -> str:
        return f"run-{self.run}/{step}"
