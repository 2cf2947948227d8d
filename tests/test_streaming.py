from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flatlens.errors import BadInputError
from flatlens.frames import create_small_dataframe
from flatlens.markets import RENTALS
from flatlens.plans import streams
from flatlens.streaming import merge_table
from flatlens.streaming.arrivals import replay_source, read_folder_stream
from flatlens.streaming.job import append_job
from flatlens.streaming.listings import validate_listings
from flatlens.streaming.merge_table import INITIAL_LOAD_BATCH_ID, CountTable, MergeTable
from flatlens.streaming.rentals import MonthlyRents
from tests.building import (
    NAN,
    make_arrow_source,
    write_landing_file,
    make_source_df,
    update,
    write_sources,
)
from tests.comparing import assert_same_rows, column


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a landing file and runs a job until caught up. Each call restarts the job."""

    def run(query, source_name, rows, data_dir=None):
        write_landing_file(tmp_path / "landing", source_name, rows)
        return query(spark, data_dir, str(tmp_path / "out"), str(tmp_path / "landing"))

    return run


def test_deduplicates_across_restarts(spark, deliver, tmp_path):
    # Synthetic strings crafted to produce an XXH64 hash collision.
    colliding_strings = [
        "!!!~~~~!" + "x" * 24 + "!!!!~!~~" + "y" * 24,
        '5#j^"SK"' + "x" * 24 + "!!!!81>g" + "y" * 24,
    ]
    first_batch = [
        {"lat": 0.0, "lon": NAN},
        {"id": "bad", "floor": 0},
        *({"seller_type": text} for text in colliding_strings),
    ]
    second_batch = [
        {"lat": -0.0, "lon": None},
        {"id": "bad", "floor": 0},
        {"lat": 1.0, "date_posted": "2001-01-01"},
    ]
    deliver(streams.stream_listing_validation, "secondary_market", first_batch)
    accepted_df = deliver(
        streams.stream_listing_validation, "secondary_market", second_batch
    )
    assert sorted(column(accepted_df, "date_posted")) == [
        date(2001, 1, 1),
        *[date(2024, 3, 15)] * 3,
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out/streams/validated_resales/quarantine")
    )
    assert_same_rows(
        quarantine_df.select("id", "reason").collect(), [("bad", "invalid_value")]
    )


def test_heavily_repeated_row_is_deduplicated_before_shuffle(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "rentals",
        [{"id": str(i) if i % 1000 == 0 else "stuck"} for i in range(30_000)],
    )
    job = validate_listings(
        read_folder_stream(spark, str(tmp_path / "rentals"), "rentals"),
        RENTALS,
        str(tmp_path / "job"),
    )
    accepted_query, quarantine_query = job.start(availableNow=True)
    accepted_query.awaitTermination()
    quarantine_query.awaitTermination()
    assert job.result().count() == 31
    assert (
        accepted_query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_merge_keeps_latest_change_regardless_of_arrival_order(deliver, tmp_path):
    initial_rows = [
        {"id": listing_id, "monthly_rent_rub": rent}
        for listing_id in ("kept", "repriced", "gone")
        for rent in (1, 1, 2)
    ]
    data_dir = write_sources(tmp_path / "in", rentals=initial_rows)
    first_batch = [
        update(5, "gone", 9, "withdraw"),
        update(7, "repriced", 3, monthly_rent_rub=None),
        update(8, "never", 1, "withdraw"),
    ]
    second_batch = [
        update(9, "gone", 8),
        update(6, "repriced", 3),
        update(10, "kept", 99, "UPSERT"),
        update(11, "new", 1),
        *first_batch,
    ]
    deliver(streams.rental_updates_merge, "rental_updates", first_batch, data_dir)
    merged_df = deliver(
        streams.rental_updates_merge, "rental_updates", second_batch, data_dir
    )
    expected = [
        ("kept", 1, None),
        ("kept", 2, None),
        ("repriced", None, 7),
        ("new", 50_000, 11),
    ]
    assert_same_rows(
        merged_df.select("id", "monthly_rent_rub", "update_id").collect(), expected
    )


@pytest.mark.parametrize("parts", [1, 3])
def test_replay_ingests_new_files_and_rejects_modified_files(spark, tmp_path, parts):
    source_dir = tmp_path / "rentals.parquet"
    job_dir = str(tmp_path / "job")
    source_dir.mkdir()

    def write_and_replay(**ids_by_file):
        for name, ids in ids_by_file.items():
            pq.write_table(
                make_arrow_source(
                    "rentals", [{"id": listing_id} for listing_id in ids]
                ),
                source_dir / f"{name}.parquet",
            )
        return sorted(
            column(
                append_job(
                    job_dir,
                    {"rows": replay_source(spark, str(tmp_path), "rentals", job_dir)},
                ).catch_up(),
                "id",
            )
        )

    assert write_and_replay(
        **{f"part{i}": "abcdef"[i::parts] for i in range(parts)}
    ) == list("abcdef")
    assert write_and_replay(later="gh") == list("abcdefgh")
    with pytest.raises(BadInputError, match="later.parquet has changed"):
        write_and_replay(later="ghi")


def test_history_orders_late_updates_by_event_time(deliver, tmp_path):
    data_dir = write_sources(
        tmp_path / "in", rentals=[{"id": "a", "floor": floor} for floor in (1, 1, 2)]
    )
    first_batch = [update(5, "a", 5), update(9, "a", 9, "withdraw")]
    deliver(streams.rental_listing_history, "rental_updates", first_batch, data_dir)
    second_batch = [
        update(4, "a", 5),
        update(1, "a", 1, "withdraw"),
        update(7, "a", 7),
        update(8, "a", 8, "other"),
        *first_batch,
    ]
    history_df = deliver(
        streams.rental_listing_history, "rental_updates", second_batch, data_dir
    )
    assert_same_rows(
        history_df.selectExpr(
            "update_id", "minute(valid_from)", "minute(valid_to)", "ended_by"
        ).collect(),
        [(None, None, 1, "withdraw")] * 2
        + [(4, 5, 5, "upsert"), (5, 5, 7, "upsert"), (7, 7, 9, "withdraw")],
    )


def test_count_table_preserves_totals_across_compaction(spark, tmp_path):
    table = CountTable(spark, str(tmp_path), ["id"], max_changes=1)
    for batch_id, rows in enumerate([[(1, 2), (2, 5)], [(1, -2), (3, 1)], [(2, 1)]]):
        table.merge(
            create_small_dataframe(spark, rows, "id long, weight long"), batch_id
        )
    assert_same_rows(table.read().collect(), [(2, 6), (3, 1)])
    assert_same_rows(table.rows_for(spark.range(3, 500)).collect(), [(3, 1)])
    assert len(table.unused_paths()) == 1


def test_live_stock_reflects_district_changes_and_withdrawals(deliver):
    first_batch = [
        update(1, "a", 1, district="Old"),
        update(2, "b", 5),
        update(3, "c", 2),
        update(4, "d", 2),
    ]
    assert (
        deliver(streams.stream_live_rental_stock, "rental_updates", first_batch).count()
        == 2
    )
    second_batch = [
        update(5, "a", 3, monthly_rent_rub=70_000),
        update(6, "b", 6, "withdraw"),
        update(7, "d", 7, floor=0),
    ]
    stock_df = deliver(streams.stream_live_rental_stock, "rental_updates", second_batch)
    assert_same_rows(
        stock_df.collect(),
        [("North", "Riverside", 2, 60_000.0, datetime(2026, 1, 1, 0, 3))],
    )


def test_feed_quality_counts_a_redelivered_update_once(deliver):
    late_update = update(1, "a", 1, delay=3600.5, rooms=None)
    deliver(
        streams.stream_feed_quality,
        "rental_updates",
        [late_update, update(2, "b", 2000, delay=-2)],
    )
    daily_df = deliver(
        streams.stream_feed_quality,
        "rental_updates",
        [late_update, update(3, "c", 2, "withdraw", delay=3600)],
    )
    assert_same_rows(
        daily_df.collect(),
        [
            (date(2026, 1, 1), 3, 2, 1, 1, 1, 3600.5),
            (date(2026, 1, 2), 1, 1, 0, 0, 0, -2.0),
        ],
    )


def test_only_changed_months_are_rewritten(spark, tmp_path):
    rentals_df = make_source_df(
        spark,
        "rentals",
        [{"id": str(month), "date_posted": f"2024-0{month}-10"} for month in (1, 2, 3)],
    )
    monthly_rents = MonthlyRents(rentals_df, str(tmp_path))
    data_dir = tmp_path / "months" / "data"

    def apply_and_get_rewritten_months(updates, batch_id):
        existing_paths = set(data_dir.iterdir())
        monthly_rents.apply(make_source_df(spark, "rental_updates", updates), batch_id)
        return sorted(
            month
            for path in set(data_dir.iterdir()) - existing_paths
            for month in column(spark.read.parquet(str(path)), "year_month")
        )

    month_change = update(1, "1", 5, date_posted="2024-03-31")
    assert apply_and_get_rewritten_months(
        [
            month_change,
            update(2, "outlier", 5, date_posted="2024-02-01", monthly_rent_rub=9),
        ],
        0,
    ) == ["2024-01", "2024-03"]
    assert apply_and_get_rewritten_months([month_change], 0) == []
    assert (
        apply_and_get_rewritten_months(
            [month_change, update(3, "1", 4, date_posted="2024-02-01")], 1
        )
        == []
    )
    assert_same_rows(
        monthly_rents.read().select("year_month", "listings_count").collect(),
        [("2024-02", 1), ("2024-03", 2)],
    )


@pytest.mark.parametrize("stored_rows", [3, 50_000])
def test_compaction_preserves_rows_and_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch, stored_rows
):
    monkeypatch.setattr(merge_table, "_GRACE_COMMITS", 1)
    MergeTable(spark, str(tmp_path), ["id"]).replace(
        spark.range(stored_rows).selectExpr("id", "-1L AS batch"), INITIAL_LOAD_BATCH_ID
    )
    (initial_path,) = Path(tmp_path, "data").iterdir()
    table = MergeTable(spark, str(tmp_path), ["id"], max_changes=2)
    for batch_id in (0, 1, 2, 1):
        table.merge(
            create_small_dataframe(
                spark,
                [(batch_id % 2, batch_id), (None, batch_id)],
                "id long, batch long",
            ),
            batch_id,
        )
    assert table.read().count() == stored_rows + 1
    assert_same_rows(
        table.read().filter("batch >= 0").collect(), [(0, 2), (1, 1), (None, 2)]
    )
    assert initial_path.exists()
    assert len(list(Path(tmp_path, "data").iterdir())) == 2


def test_stale_update_does_not_overwrite_compacted_row(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["id"], ["changed_at", "update_id"])
    table.replace(
        make_source_df(
            spark,
            "rental_updates",
            [update(5, "a", 9), update(6, "b", 1), update(7, "c", 4)],
        ),
        0,
    )
    table.merge(
        make_source_df(
            spark,
            "rental_updates",
            [update(8, "a", 8), update(9, "b", 4), update(1, "c", 4)],
        ),
        1,
    )
    assert_same_rows(
        table.read().select("id", "update_id").collect(), [("a", 5), ("b", 9), ("c", 7)]
    )
