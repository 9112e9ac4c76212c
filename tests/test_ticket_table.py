"""The stored ticket table: new pages only, archived pages, rewritten landings and runs that stop midway."""

from pathlib import Path

import pytest

from deskpulse.operators.tickets import current_tickets
from deskpulse.plans import inputs, ticket_table
from tests import fixtures

S = fixtures.SETTINGS


@pytest.fixture()
def landing(spark, tmp_path):
    """A landing with the first issue page only, and a function that lands more pages as files of their own."""
    complete = fixtures.land(spark, str(tmp_path / "complete"))
    pages = spark.read.parquet(f"{complete}/issue_pages.parquet")
    partial = str(tmp_path / "partial")

    def land(condition: str, mode: str = "append") -> None:
        pages.where(condition).coalesce(1).write.mode(mode).parquet(f"{partial}/issue_pages.parquet")

    land("page_id = 1")
    return partial, land


def rows(df):
    return sorted(map(repr, df.collect()))


def from_all_pages(spark, folder):
    return rows(current_tickets(inputs.snapshots(spark, folder, S)))


def parsed_pages(spark, out_dir):
    """Ids of the pages parsed for each stored version."""
    folders = Path(out_dir).glob("ticket_table/*/version-*/pages")
    return sorted(sorted(r.page_id for r in spark.read.parquet(str(f)).collect()) for f in folders)


def test_only_new_pages_are_parsed(spark, landing, out_dir):
    folder, land = landing
    assert rows(inputs.tickets(spark, folder, S, out_dir)) == from_all_pages(spark, folder)
    land("page_id > 1")
    for _ in range(2):
        assert rows(inputs.tickets(spark, folder, S, out_dir)) == from_all_pages(spark, folder)
    assert parsed_pages(spark, out_dir) == [[1], [2, 3, 4, 5]]
    bad = [r.page_id for f in Path(out_dir).glob("ticket_table/*/version-*/quarantine") for r in spark.read.parquet(str(f)).collect()]
    assert sorted(bad) == [3, 4, 5]


def test_tickets_of_archived_pages_stay(spark, landing, out_dir):
    folder, land = landing
    first_files = list(Path(folder, "issue_pages.parquet").glob("*part-*"))
    land("page_id > 1")
    complete = rows(inputs.tickets(spark, folder, S, out_dir))
    for file in first_files:
        file.unlink()
    assert from_all_pages(spark, folder) != complete
    assert rows(inputs.tickets(spark, folder, S, out_dir)) == complete


def test_a_rewritten_landing_starts_a_new_table(spark, landing, out_dir):
    folder, land = landing
    before = rows(inputs.tickets(spark, folder, S, out_dir))
    land("page_id = 2", mode="overwrite")
    after = rows(inputs.tickets(spark, folder, S, out_dir))
    assert after == from_all_pages(spark, folder) != before
    land("page_id < 0", mode="overwrite")
    assert rows(inputs.tickets(spark, folder, S, out_dir)) == []


@pytest.mark.parametrize("writes_before_stop", range(4))
def test_a_run_that_stops_midway_leaves_the_last_version(spark, landing, out_dir, monkeypatch, writes_before_stop):
    folder, land = landing
    inputs.tickets(spark, folder, S, out_dir)
    land("page_id > 1")
    done, write = [], ticket_table.write_table

    def stopping_write(df, path):
        if len(done) == writes_before_stop:
            raise RuntimeError("stopped for the test")
        done.append(path)
        write(df, path)

    with monkeypatch.context() as patched:
        patched.setattr(ticket_table, "write_table", stopping_write)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            inputs.tickets(spark, folder, S, out_dir)
    assert rows(inputs.tickets(spark, folder, S, out_dir)) == from_all_pages(spark, folder)


def test_new_pages_rewrite_only_the_buckets_of_their_tickets(spark, landing, out_dir, monkeypatch):
    folder, land = landing
    monkeypatch.setattr(ticket_table, "SNAPSHOTS_PER_BUCKET", 1)
    inputs.tickets(spark, folder, S, out_dir)

    def bucket_files():
        return set(Path(out_dir).glob("ticket_table/*/version-*/tickets/bucket=*"))

    first = bucket_files()
    assert len(first) > 3
    land("page_id = 2")
    assert rows(inputs.tickets(spark, folder, S, out_dir)) == from_all_pages(spark, folder)
    keys = {r.ticket_key for r in inputs.snapshots(spark, folder, S).where("page_id = 2").collect()}
    second = bucket_files() - first
    assert 0 < len(second) <= len(keys) < len(first)
    names = {path.name for path in second}
    assert ticket_table.expired_buckets(spark, folder, S.fields, out_dir) == []
    expired = ticket_table.expired_buckets(spark, folder, S.fields, out_dir, keep=1)
    assert sorted(expired) == sorted(str(path) for path in first if path.name in names)
