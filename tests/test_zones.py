"""Results do not depend on the session time zone: all times are zone-free wall-clock values."""

import pytest

from larder import queries


@pytest.mark.parametrize("name", ["restaurant_history", "dm_timestamps", "courier_ledger", "stream_courier_tips_hourly"])
def test_same_result_in_another_zone(spark, sf0001, name):
    utc = set(tuple(r) for r in getattr(queries, name)(spark, sf0001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = set(tuple(r) for r in getattr(queries, name)(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
