"""Readers that see one published state of a warehouse, however long they take.

A reader looks at the publication log once and leaves a small note, its lease,
that says which runs it reads.  Later publications don't move it, and runs are
not removed while a lease names them (``Warehouse.retire_runs``).
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ingot.sources.publish import Warehouse


_MADE: set[str] = set()


def name_published(wh: Warehouse, runs: dict[str, str]) -> str:
    """Register the tables of ``runs`` (layer to run) in a new namespace, and return its name.

    Gold tables keep their names; those of other layers are led by the layer,
    as in ``silver_crm_cust_info``.  The names are external tables.
    """
    namespace = f"published_{uuid.uuid4().hex}"
    _MADE.add(namespace)
    wh.spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{wh.root}/catalog/{namespace}'")
    for layer, run in runs.items():
        if "/" in layer:
            continue
        for table in wh.tables(run, layer):
            name = table if layer == "gold" else f"{layer}_{table}"
            wh.spark.catalog.createTable(f"{namespace}.{name}", wh.table_path(run, layer, table), "parquet")
    return namespace


def _forget(wh: Warehouse, namespace: str) -> None:
    """Drop a namespace made by ``name_published`` in this process; its tables' files stay."""
    if namespace in _MADE:
        wh.spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")
        _MADE.discard(namespace)


def use_published(wh: Warehouse) -> None:
    """Let the session's plain table names mean the newest published state.

    All names are registered anew before one switch of the current namespace
    makes them valid together; a failure before it leaves the old ones in place.
    """
    catalog = wh.spark.catalog
    before = catalog.currentDatabase()
    catalog.setCurrentDatabase(name_published(wh, wh.published()))
    _forget(wh, before)


class Reader:
    """The newest published state, held until ``close``; a context manager."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        while True:
            self.runs = wh.published()
            self._lease = wh.add_lease(self.runs)
            # A publication in between may already have removed what the lease names.
            if wh.published() == self.runs:
                break
            wh.remove_lease(self._lease)

    def table(self, layer: str, table: str) -> DataFrame:
        if layer not in self.runs:
            raise LookupError(f"layer {layer!r} has not been published in {self.wh.root}")
        return self.wh.spark.read.parquet(self.wh.table_path(self.runs[layer], layer, table))

    @cached_property
    def session(self) -> SparkSession:
        """A session of its own in which plain names, such as ``fact_sales``, mean this state."""
        session = self.wh.spark.newSession()
        session.catalog.setCurrentDatabase(name_published(self.wh, self.runs))
        return session

    def close(self) -> None:
        """Give the state up; its runs may be removed from now on."""
        self.wh.remove_lease(self._lease)
        if "session" in self.__dict__:
            _forget(self.wh, self.session.catalog.currentDatabase())

    def __enter__(self) -> Reader:
        return self

    def __exit__(self, *_) -> None:
        self.close()
