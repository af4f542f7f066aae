from datetime import date

from feedloom.operators import cursors
from feedloom.plans.history import REPLAYED_ARTICLES_SCHEMA, replay_daily_runs
from feedloom.sources.cursor_store import CursorStore
from feedloom.sources.dataset import Dataset
from feedloom.sources.tables import ParquetTable
from feedloom.workspace import scratch
from tests import brute_force
from tests.helpers import collect_row_counts, utc

CURSORS_SCHEMA = "feed string, cursor date"


def june_date(day):
    return day and date(2024, 6, day)


def test_filter_drops_dates_on_or_before_cursor(spark):
    rows = [(feed, june_date(day)) for feed in ("a", "new") for day in (1, 2, 3, None)]
    entries_df = spark.createDataFrame(rows, "feed string, published_day date")
    filtered_df = cursors.filter_by_cursor(
        entries_df, spark.createDataFrame([("a", june_date(2))], CURSORS_SCHEMA)
    )
    assert set(collect_row_counts(filtered_df.drop("cursor"))) == set(rows[2:])


def test_future_dates_do_not_advance_cursor(spark):
    entries = [
        ("a", date(2024, 2, 27)),
        ("a", date(2024, 3, 1)),
        ("a", date(2024, 3, 2)),
        ("b", None),
    ]
    rows = [(*entry, utc(2024, 3, 1, 23, 59)) for entry in entries]
    entries_df = spark.createDataFrame(
        rows, "feed string, published_day date, seen_at timestamp"
    )
    assert dict(cursors.propose_cursors(entries_df, "seen_at").collect()) == {
        "a": date(2024, 2, 29),
        "b": None,
    }


def test_stored_cursors_are_monotonic(spark, tmp_path):
    path = str(tmp_path / "cursors")
    assert CursorStore(spark, path).read().isEmpty()
    for updates in ([("a", june_date(2))], [("a", june_date(1))], [("a", None)], []):
        CursorStore(spark, path).save(spark.createDataFrame(updates, CURSORS_SCHEMA))
        assert CursorStore(spark, path).read().collect() == [("a", june_date(2))]


def test_earlier_duplicate_advances_cursor_when_later_duplicate_is_filtered(spark):
    # Each poll's last duplicate is filtered out only because the previous poll's first one advanced the cursor.
    days_by_poll = {
        1: [5],
        2: [10, 4],
        3: [15, 9],
        4: [20, 14],
        5: [19],
        6: [25, 20],
        7: [21],
    }
    rows = [
        ("a", poll, seq, "story", june_date(day), utc(2024, 7, 1))
        for poll, days in days_by_poll.items()
        for seq, day in enumerate(days)
    ]
    schema = "feed string, poll int, seq int, id string, published_day date, seen_at timestamp"
    writes = []
    with scratch(spark) as materialize:
        filtered_df, final_cursors_df = cursors.filter_by_running_cursor(
            spark.createDataFrame(rows, schema),
            None,
            step=["poll"],
            poll="poll",
            seen_at="seen_at",
            materialize=lambda df: writes.append(df) or materialize(df),
        )
        retained_days = {
            row["poll"]: row["published_day"].day for row in filtered_df.collect()
        }
        assert retained_days == {1: 5, 2: 10, 3: 15, 4: 20, 6: 20, 7: 21}
        assert final_cursors_df.collect() == [("a", june_date(20))]
    assert len(writes) == 6


def test_replay_saves_final_cursors(spark, hostile_dir, tmp_path):
    store = CursorStore(spark, str(tmp_path / "cursors"))
    target = ParquetTable(spark, str(tmp_path / "articles"), REPLAYED_ARTICLES_SCHEMA)
    replay_daily_runs(Dataset(spark, hostile_dir)["feed_entries"], target, store)
    assert dict(store.read().collect()) == brute_force.expected_replay(hostile_dir)[1]
