"""Feed streams: results equal the whole-feed statements after stops, restarts
and files landing out of order."""

import datetime as dt
import os

import pandas as pd
import pytest

from marketlens.functions.calendar import hour_start, micros_between
from marketlens.plans import jobs
from marketlens.streaming import feed as fs
from tests import oracle

REPORTS = {
    "order_item_lines": (fs.order_item_lines, fs.STREAM_ORDER_ITEM_FEED_SQL),
    "seller_totals": (fs.seller_totals, fs.STREAMING_SELLER_TOTALS_SQL),
    "hourly_revenue": (fs.hourly_revenue, fs.STREAMING_FEED_HOURLY_REVENUE_SQL),
    "file_stats": (fs.file_stats, fs.STREAMING_FEED_FILE_STATS_SQL),
}


def _land(frame: pd.DataFrame, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    frame.to_parquet(os.path.join(folder, name), index=False)


@pytest.fixture(scope="module")
def feed_parts(odd_root):
    feed = pd.read_parquet(os.path.join(odd_root, "order_item_feed.parquet"))
    feed = feed.sort_values("feed_offset").reset_index(drop=True)
    return [feed.iloc[k::4] for k in range(4)], os.path.join(odd_root, "order_item_feed.parquet")


def _run(spark, landing, out):
    raw = fs.feed_stream(spark, landing, file_glob="*.parquet", max_files_per_trigger=1)
    fs.await_all(fs.run_feed_streams(raw, out))


def test_restart_and_out_of_order_landing(spark, feed_parts, odd_root, tmp_path):
    parts, _ = feed_parts
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Later offsets land first, so lower offsets of the same line arrive afterwards.
    _land(parts[3], landing, "part-3.parquet")
    _land(parts[1], landing, "part-1.parquet")
    _run(spark, landing, out)
    _land(parts[0], landing, "part-0.parquet")
    _land(parts[2], landing, "part-2.parquet")
    _run(spark, landing, out)
    _run(spark, landing, out)  # nothing new: a restart changes nothing
    for name, (read, sql) in REPORTS.items():
        ok, msg = oracle.compare(read(spark, out), odd_root, sql)
        assert ok, f"{name}: {msg}"
    invalid = spark.read.parquet(f"{out}/quarantine")
    assert invalid.where("reject_reason IS NULL").count() == 0
    assert invalid.count() == spark.read.parquet(f"{out}/parsed") \
        .where("reject_reason IS NOT NULL").count()


def test_late_lines_are_set_aside(spark, feed_parts, odd_root, tmp_path):
    parts, _ = feed_parts
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(pd.concat(parts), landing, "all.parquet")
    raw = fs.feed_stream(spark, landing, file_glob="*.parquet")
    fs.await_all(fs.run_feed_streams(raw, out, which=("copies",)))
    hourly = fs.hourly_revenue(spark, out)
    late = fs.late_lines(spark, out)
    assert late.count() == hourly.groupBy().sum("late_lines").collect()[0][0]


def test_csv_landing_folder(spark, feed_parts, odd_root, tmp_path):
    parts, _ = feed_parts
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    for k, part in enumerate(parts):
        frame = part.copy()
        frame["received_at"] = frame["received_at"].dt.strftime("%Y-%m-%d %H:%M:%S.%f")
        frame.to_csv(os.path.join(landing, f"part-{k}.csv"), index=False)
    raw = fs.feed_stream(spark, landing, file_glob="*.csv", file_format="csv",
                         max_files_per_trigger=2)
    fs.await_all(fs.run_feed_streams(raw, out, which=("parsed", "lines")))
    for name in ("order_item_lines", "seller_totals"):
        read, sql = REPORTS[name]
        ok, msg = oracle.compare(read(spark, out), odd_root, sql)
        assert ok, f"{name}: {msg}"


def test_jobs_resume_from_their_state_folder(spark, feed_parts, odd_root, tmp_path):
    parts, _ = feed_parts
    root, state = str(tmp_path), str(tmp_path / "state")
    landing = str(tmp_path / "order_item_feed.parquet")
    _land(parts[2], landing, "part-2.parquet")
    before = jobs.streaming_seller_totals(spark, root, state).collect()
    for k in (3, 0, 1):
        _land(parts[k], landing, f"part-{k}.parquet")
    after = jobs.streaming_seller_totals(spark, root, state)
    assert before != after.collect()
    ok, msg = oracle.compare(after, odd_root, fs.STREAMING_SELLER_TOTALS_SQL)
    assert ok, msg
    # Each file was read once: two micro-batches, the second with the later files.
    assert spark.read.parquet(f"{state}/lines").select("batch_id").distinct().count() == 2


def test_event_hours_do_not_depend_on_the_time_zone(spark):
    # 02:30 does not exist on this day in New York.
    times = spark.sql("SELECT timestamp_ntz'2023-03-12 01:00:00' AS a, timestamp_ntz'2023-03-12 02:30:10' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = times.select(hour_start(times["b"]), micros_between(times["a"], times["b"])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (dt.datetime(2023, 3, 12, 2), 5_410_000_000)
