"""Streams over landed files: restarts, late rows and batches that come again."""

import datetime as dt

from covera.operators import weather as W
from covera.streaming import articles as SA
from covera.streaming import weather as SW

NOON = dt.datetime(2026, 3, 1, 12)


def _article(seq, url, title="A title"):
    """A scraped record, made up for the test."""
    return (seq, title, url, "press", "Text.", None, "2026-03-01", NOON)


def test_articles_are_stored_once_over_restarts_and_replays(spark, tmp_path):
    args = dict(landing_dir=f"{tmp_path}/landing", table=f"{tmp_path}/articles", archive_dir=f"{tmp_path}/archive",
                report_dir=f"{tmp_path}/reports", checkpoint_dir=f"{tmp_path}/checkpoint")

    def land(*records):
        spark.createDataFrame(records, SA.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(args["landing_dir"])
        SA.run_article_stream(spark, **args)

    def stored():
        return sorted(tuple(r) for r in SA.read_articles(spark, args["report_dir"]).select("article_id", "seq", "url_source", "titre").collect())

    def counts():
        return sorted(tuple(r) for r in spark.read.parquet(args["report_dir"]).select("batch_id", "inserted").collect())

    land(_article(3, "u/1", "later"), _article(2, " u/1 ", "&amp;lt; first"), _article(1, "u/1", "<b></b>"), _article(4, None), _article(5, "u/2"))
    first = [(1, 2, "u/1", "&lt; first"), (2, 5, "u/2", "A title")]
    assert stored() == first and counts() == [(0, 2)]
    land(_article(0, "u/1", "stored rows win"), _article(6, "u/3"), _article(7, "u/2"))
    assert stored() == [*first, (3, 6, "u/3", "A title")] and counts() == [(0, 2), (1, 1)]
    SA.run_article_stream(spark, **args)
    SA.store_batch(spark.createDataFrame([_article(6, "u/3")], SA.RAW_SCHEMA), 1, args["table"], args["report_dir"])
    assert stored() == [*first, (3, 6, "u/3", "A title")] and counts() == [(0, 2), (1, 1)]
    assert spark.read.json(args["archive_dir"]).count() == 8


def test_latest_weather_follows_late_rows_and_restarts(spark, tmp_path):
    regions = spark.createDataFrame([(1, "north"), (2, "south")], "region_id long, nom_region string")
    landing, table = f"{tmp_path}/landing", f"{tmp_path}/latest"

    def reply(i, region, hour, temp):
        """A weather reply, made up for the test."""
        return (i, NOON, region, f'{{"main": {{"temp": {temp}, "humidity": 50}}}}', NOON.replace(hour=hour))

    batches = [[reply(1, "north", 8, 1), reply(2, "south", 9, 2)],
               [reply(3, "north", 7, 3), reply(4, "south", 9, 4), reply(5, "east", 9, 5)],
               [reply(6, "north", 10, 6), reply(7, "north", 11, 900)]]
    for batch in batches:
        spark.createDataFrame(batch, SW.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        SW.run_latest_weather_stream(spark, landing, regions, table, f"{tmp_path}/checkpoint")
        whole = W.latest_weather(W.weather_readings(spark.read.parquet(landing), regions)[0], regions)
        assert sorted(map(tuple, SW.read_latest_weather(spark, table).collect())) == sorted(map(tuple, whole.collect()))
    assert {r["region_id"]: r["landing_id"] for r in SW.read_latest_weather(spark, table).collect()} == {1: 6, 2: 4}
