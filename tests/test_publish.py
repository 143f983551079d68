"""The publication log: readers see only published runs, and entries are never overwritten."""

import datetime as dt

import pytest

from ingot.sources.publish import Warehouse
from ingot.sources.readers import Reader, use_published


def test_publication_log(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    assert wh.published() == {}
    with pytest.raises(LookupError):
        wh.read("silver", "t")

    first = wh.new_run()
    wh.write(first, "silver", "t", spark.range(3))
    wh.write(first, "gold", "t", spark.range(5))
    # Written but not yet published: readers still see nothing.
    assert wh.published() == {}
    wh.publish({"silver": first, "gold": first})
    assert wh.read("silver", "t").count() == 3

    second = wh.new_run()
    wh.write(second, "silver", "t", spark.range(7))
    wh.publish({"silver": second})
    # Only the named layer moves; gold stays on the earlier run.
    assert wh.published() == {"silver": second, "gold": first}
    assert wh.read("silver", "t").count() == 7
    assert wh.read("gold", "t").count() == 5


def test_only_own_run_folders_are_removed(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(ValueError):
        wh.remove_own(f"{scratch}/elsewhere")
    run = wh.new_run()
    path = wh.write(run, "staging", "x", spark.range(1))
    assert wh.exists(path)
    wh.remove_own(path)
    assert not wh.exists(path)


def test_existing_log_entry_is_not_replaced(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.write_text(f"{wh.root}/published/000000000001.json", '{"layers": {"silver": "a"}}')
    with pytest.raises(RuntimeError):
        wh.write_text(f"{wh.root}/published/000000000001.json", '{"layers": {"silver": "b"}}')
    assert wh.published() == {"silver": "a"}


def publish_state(spark, wh, rows):
    """A run whose two gold tables have as many rows."""
    run = wh.new_run()
    for table in ("a", "b"):
        wh.write(run, "gold", table, spark.range(rows))
    wh.publish({"gold": run})
    return run


def test_replaced_runs_go_once_nobody_reads_them(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    there = lambda run: wh.exists(f"{wh.root}/runs/{run}")
    first = publish_state(spark, wh, 1)
    reader = Reader(wh)
    held = reader.table("gold", "a")
    second, third = publish_state(spark, wh, 2), publish_state(spark, wh, 3)
    assert wh.retire_runs(dt.timedelta(hours=1)) == []
    assert [there(r) for r in (first, second, third)] == [True] * 3
    wh.retire_runs()
    assert [there(r) for r in (first, second, third)] == [True, False, True]
    assert held.count() == 1
    reader.close()
    wh.retire_runs()
    assert [there(r) for r in (first, second, third)] == [False, False, True]
    assert wh.read("gold", "a").count() == 3


def test_runs_of_other_processes_are_left(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh")
    first = publish_state(spark, wh, 1)
    publish_state(spark, wh, 2)
    monkeypatch.setattr(Warehouse, "_made", set())
    assert wh.retire_runs() == [first]
    assert wh.exists(f"{wh.root}/runs/{first}")


def test_names_move_together(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh")
    names = lambda session: [session.table(t).count() for t in ("a", "b")]
    try:
        publish_state(spark, wh, 1)
        use_published(wh)
        with Reader(wh) as reader:
            assert names(spark) == names(reader.session) == [1, 1]
            publish_state(spark, wh, 2)
            register = type(spark.catalog).createTable

            def breaks_off(catalog, name, *args):
                if name.endswith(".b"):
                    raise OSError("made up for the test")
                return register(catalog, name, *args)

            monkeypatch.setattr(type(spark.catalog), "createTable", breaks_off)
            with pytest.raises(OSError):
                use_published(wh)
            assert names(spark) == [1, 1]
            monkeypatch.undo()
            use_published(wh)
            assert names(spark) == [2, 2]
            assert names(reader.session) == [1, 1]
    finally:
        spark.catalog.setCurrentDatabase("default")
