"""Staged writes and all-or-nothing publication of warehouse layers on plain Parquet.

A warehouse folder holds every run's tables under ``runs/<run id>/<layer>/<table>``
and a small publication log under ``published/``.  A job writes all the tables
of a run first; only when every write has succeeded does it add one log entry
naming the run of each layer it publishes.  Readers resolve a layer through
the newest log entry, so they keep seeing the previous complete snapshot until
the new one is published, a failed or stopped run changes nothing, and a
rerun never appends to an earlier run.

Log entries are tiny JSON files created under a temporary name and renamed
into place, which the Hadoop file system API makes atomic on HDFS and local
disks; on object stores a single small object write is atomic as well.  The
log is read on the driver; it holds one entry per publication, never table data.

Replaced runs take space until ``retire_runs`` removes them.  It keeps what the
newest entry names, what a reader still holds (``ingot.sources.readers``) and
what was replaced only lately, and it removes only runs that this process made;
those of earlier processes are listed for the warehouse's owner.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ingot.session import scratch_path


LEASES = "readers"
# A reader that has not closed after this time counts as gone.
LEASE_TIME = dt.timedelta(days=2)


def now_text() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


class Warehouse:
    """Run folders and the publication log of one warehouse folder."""

    # Folders of the runs and leases that this process made, the only ones it may remove.
    _made: set[str] = set()

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_path(spark, "warehouse")).rstrip("/")

    # --- file system helpers (Hadoop API through the JVM gateway) ---

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def write_text(self, path: str, text: str) -> None:
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        fs = self._fs(path)
        out = fs.create(self._path(tmp), False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(self._path(tmp), self._path(path)):
            fs.delete(self._path(tmp), False)
            raise RuntimeError(f"could not publish {path}: it already exists")

    def _read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _list(self, folder: str) -> list[str]:
        fs = self._fs(folder)
        p = self._path(folder)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def _remove(self, path: str) -> None:
        self._fs(path).delete(self._path(path), True)

    def remove_own(self, path: str) -> None:
        """Delete a folder of a run that this process made (never a caller's path)."""
        run = path.removeprefix(f"{self.root}/runs/").split("/")[0]
        if f"{self.root}/runs/{run}" not in self._made or not f"{path}/".startswith(f"{self.root}/runs/{run}/"):
            raise ValueError(f"refusing to delete {path}: not in a run that this process made")
        self._remove(path)

    def add_lease(self, runs: dict[str, str]) -> str:
        """Note that a reader holds ``runs``; returns the note's path."""
        path = f"{self.root}/{LEASES}/{uuid.uuid4().hex}.json"
        self._made.add(path)
        self.write_text(path, json.dumps({"runs": sorted(set(runs.values())), "opened_at": now_text()}))
        return path

    def remove_lease(self, path: str) -> None:
        """Delete the lease of a reader that this process opened; it may be gone already."""
        if path in self._made:
            self._remove(path)
            self._made.discard(path)

    def stored_bytes(self, path: str) -> int:
        """Bytes that a file or folder takes, 0 if there is none."""
        return int(self._fs(path).getContentSummary(self._path(path)).getLength()) if self.exists(path) else 0

    # --- runs ---

    def new_run(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        run = f"{stamp}-{uuid.uuid4().hex[:8]}"
        self._made.add(f"{self.root}/runs/{run}")
        return run

    def runs(self) -> list[str]:
        """The runs that are stored, published or not."""
        return self._list(f"{self.root}/runs")

    def tables(self, run: str, layer: str) -> list[str]:
        """The tables that a run holds of a layer."""
        return self._list(f"{self.root}/runs/{run}/{layer}")

    def table_path(self, run: str, layer: str, table: str) -> str:
        return f"{self.root}/runs/{run}/{layer}/{table}"

    def write(self, run: str, layer: str, table: str, df: DataFrame) -> str:
        path = self.table_path(run, layer, table)
        df.write.mode("overwrite").parquet(path)
        return path

    def join_parts(self, folder: str, path: str, head: str) -> None:
        """Make one file at ``path`` of the text ``head`` and the part files of a run's folder; the folder goes.

        File systems that can join files, such as HDFS, move no data; for
        others the bytes are copied part by part.
        """
        fs, hadoop = self._fs(folder), self.spark._jvm.org.apache.hadoop
        first = self._path(f"{folder}/head")
        self.write_text(str(first), head)
        stored = {s.getPath().getName(): s.getPath() for s in fs.listStatus(self._path(folder)) if s.getLen() > 0}
        parts = [stored[name] for name in sorted(stored) if name.startswith("part-")]
        if parts and fs.hasPathCapability(first, "fs.capability.paths.concat"):
            joined = self.spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(parts))
            for i, part in enumerate(parts):
                joined[i] = part
            fs.concat(first, joined)
        elif parts:
            whole = self._path(f"{folder}/whole")
            out = fs.create(whole, False)
            for part in [first, *parts]:
                stream = fs.open(part)
                hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
                stream.close()
            out.close()
            first = whole
        fs.mkdirs(self._path(path).getParent())
        if not fs.rename(first, self._path(path)):
            raise RuntimeError(f"could not write {path}: it already exists")
        self.remove_own(folder)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table of its own, make it current in place of its earlier contents, and return it."""
        run = self.new_run()
        path = self.write(run, table, table, df)
        self.publish({table: run})
        return self.spark.read.parquet(path)

    # --- publication log ---

    def _log_dir(self) -> str:
        return f"{self.root}/published"

    def published(self) -> dict[str, str]:
        """Layer -> run of the newest publication (empty before the first one)."""
        entries = [n for n in self._list(self._log_dir()) if n.endswith(".json")]
        if not entries:
            return {}
        return json.loads(self._read_text(f"{self._log_dir()}/{entries[-1]}"))["layers"]

    def publish(self, runs_by_layer: dict[str, str | None]) -> None:
        """Atomically make the given runs current for their layers; other layers stay as they are.

        A layer given without a run is no longer published.
        """
        layers = {layer: run for layer, run in {**self.published(), **runs_by_layer}.items() if run}
        entries = [n for n in self._list(self._log_dir()) if n.endswith(".json")]
        version = int(entries[-1].split(".")[0]) + 1 if entries else 1
        body = json.dumps({"layers": layers, "published_at": now_text()})
        self.write_text(f"{self._log_dir()}/{version:012d}.json", body)

    def _replaced(self) -> dict[str, dt.datetime]:
        """Runs that were published but are no longer, and when they were replaced."""
        replaced, before = {}, set()
        for name in [n for n in self._list(self._log_dir()) if n.endswith(".json")]:
            entry = json.loads(self._read_text(f"{self._log_dir()}/{name}"))
            now = set(entry["layers"].values())
            replaced.update(dict.fromkeys(before - now, dt.datetime.fromisoformat(entry["published_at"])))
            before = now
        return {run: at for run, at in replaced.items() if run not in before}

    def _held(self) -> set[str]:
        """Runs that open readers hold."""
        held, oldest = set(), dt.datetime.now(dt.timezone.utc) - LEASE_TIME
        for name in [n for n in self._list(f"{self.root}/{LEASES}") if n.endswith(".json")]:
            try:
                lease = json.loads(self._read_text(f"{self.root}/{LEASES}/{name}"))
            except Exception:
                # Closed since it was listed.
                if self.exists(f"{self.root}/{LEASES}/{name}"):
                    raise
                continue
            if dt.datetime.fromisoformat(lease["opened_at"]) > oldest:
                held.update(lease["runs"])
        return held

    def retire_runs(self, grace: dt.timedelta = dt.timedelta(0), *, unpublished: bool = False) -> list[str]:
        """Remove the replaced runs that no reader holds; return those left to the owner.

        A run goes as a whole, ``grace`` after a newer one replaced it.  The log
        and the load audit stay.  A removal that breaks off is finished by the
        next call.  Runs of earlier processes are returned, not removed.  With
        ``unpublished``, runs that never were published go too: those of failed
        loads, but also of a load still at work, so none may be.
        """
        latest, left = dt.datetime.now(dt.timezone.utc) - grace, []
        replaced = self._replaced()
        if unpublished:
            current = set(self.published().values())
            never = [run for run in self.runs() if run not in current and run not in replaced]
            replaced.update(dict.fromkeys(never, latest))
        held = self._held()
        for run, at in sorted(replaced.items()):
            path = f"{self.root}/runs/{run}"
            if run in held or at > latest or not self.exists(path):
                continue
            if path in self._made:
                self.remove_own(path)
            else:
                left.append(run)
        return left

    def current_path(self, layer: str, table: str) -> str | None:
        run = self.published().get(layer)
        return self.table_path(run, layer, table) if run else None

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_path(layer, table)
        if path is None:
            raise LookupError(f"layer {layer!r} has not been published in {self.root}")
        return self.spark.read.parquet(path)


@contextmanager
def timed():
    """Elapsed seconds of a block, available as ``t.seconds`` after it."""

    class _T:
        seconds = 0.0

    t = _T()
    start = dt.datetime.now()
    try:
        yield t
    finally:
        t.seconds = (dt.datetime.now() - start).total_seconds()
