"""Refreshes that can be taken off the disk again, once nobody reads them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from firelake.plans.refresh import refresh
from firelake.settings import written_folders
from firelake.sources.copies import delete_copy
from firelake.sources.published import RunStore

CURRENT, IN_USE, REMOVED = "atual", "em uso", "removida"


class Refreshes:
    """Makes refreshes under ``root``, and remembers what each wrote and which are being read.

    Only folders that this object's refreshes have written are ever deleted: tables, staging and
    intermediate copies, stored rows and commit entries. Whoever reads an older refresh has to
    do so within ``reading``; others should read the newest.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, RunStore(spark, root)
        self._folders: list[list[str]] = []
        self._runs: list[str | None] = []
        self._readers: Counter[int] = Counter()

    def refresh(self, base_dir: str, **options) -> int:
        """Run a refresh and return its number, from 1; a refresh that fails has a number too."""
        with written_folders() as folders:
            self._folders.append(folders)
            self._runs.append(None)
            number = len(self._runs)
            self._runs[number - 1] = refresh(self.spark, base_dir, self.store.root, **options).run_id
        return number

    @contextmanager
    def reading(self, number: int) -> Iterator[Callable[[str], DataFrame]]:
        """Keep a refresh while its tables are read; gives a function from a table's name to its rows."""
        self._readers[number] += 1
        try:
            yield lambda table: self.store.read(table, self._runs[number - 1])
        finally:
            self._readers[number] -= 1

    def clean_up(self) -> list[str]:
        """Delete all refreshes but the newest complete one and those being read; returns what became of each."""
        newest, fates = self.store.latest_run(), []
        for number, run in enumerate(self._runs, 1):
            fate = CURRENT if run == newest else IN_USE if self._readers[number] else REMOVED
            if fate == REMOVED:
                # Newest first, so that a run's commit entry goes before its tables
                while self._folders[number - 1]:
                    delete_copy(self.spark, self._folders[number - 1].pop())
            fates.append(fate)
        return fates
