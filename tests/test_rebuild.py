"""Rebuilding both tables from the archive, also when a run is stopped between its steps."""

from __future__ import annotations

import pytest

from conftest import data_dir
from tickflow.plans import rebuild
from tickflow.session import scratch_path
from tickflow.sources import tables


def _rows(frame):
    return sorted(tuple(row) for row in frame.collect())


@pytest.mark.parametrize("last_step", ["rejects", "messages", "ticks"])
def test_a_stopped_run_goes_on_where_it_was(spark, last_step, monkeypatch):
    root = data_dir("sf0.001")
    polls = tables.market_polls(spark, root)
    whole = [_rows(table) for table in rebuild.rebuild_tables(polls, scratch_path(spark, "whole"))]
    folder, make, written = scratch_path(spark, "stopped"), rebuild.make_folder, []

    def make_and_stop(session, path):
        if written and written[-1] == last_step:
            raise KeyboardInterrupt  # the next step has written its rows, but not its commit record
        written.append(path.rpartition("/")[2].partition("=")[0])
        make(session, path)

    monkeypatch.setattr(rebuild, "make_folder", make_and_stop)
    with pytest.raises(KeyboardInterrupt):
        rebuild.rebuild_tables(polls, folder)
    done = list(written)
    monkeypatch.setattr(rebuild, "make_folder", lambda session, path: (written.append(path.rpartition("/")[2].partition("=")[0]), make(session, path)))
    assert [_rows(table) for table in rebuild.rebuild_tables(polls, folder)] == whole
    assert sorted(written) == sorted(["rejects", "messages", "ticks", "means"]) and done == written[: len(done)]
    assert whole[0] and whole[1]
