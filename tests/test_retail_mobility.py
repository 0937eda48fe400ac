import os

import pytest

from carrel.plans import mobility as M
from carrel.plans import retail as R
from tests.oracle import assert_same, norm_rows, sql_rows

CASES = [
    (R.query_order_quantities, R.ORDER_QUANTITIES_SQL, False),
    (R.query_order_distinct_products, R.ORDER_DISTINCT_PRODUCTS_SQL, False),
    (R.query_profit_by_customer, R.PROFIT_BY_CUSTOMER_SQL, False),
    (R.query_sales_by_state_date, R.SALES_BY_STATE_DATE_SQL, False),
    (R.query_sales_by_category_date, R.SALES_BY_CATEGORY_DATE_SQL, False),
    (R.query_sales_by_customer_name, R.SALES_BY_CUSTOMER_NAME_SQL, False),
    (R.query_distinct_customers, R.DISTINCT_CUSTOMERS_SQL, False),
    (R.query_customers_by_profit, R.CUSTOMERS_BY_PROFIT_SQL, True),
    (R.query_top_k_customers_by_profit, R.TOP_K_CUSTOMERS_BY_PROFIT_SQL, True),
    (R.query_top_k_rows_by_profit, R.TOP_K_ROWS_BY_PROFIT_SQL, True),
    (R.query_orders_by_ship_date, R.ORDERS_BY_SHIP_DATE_SQL, True),
    (R.query_order_ids_descending, R.ORDER_IDS_DESCENDING_SQL, True),
    (M.query_station_hourly_service, M.STATION_HOURLY_SERVICE_SQL, False),
    (M.query_station_daily_service, M.STATION_DAILY_SERVICE_SQL, False),
    (M.query_station_traffic_levels, M.STATION_TRAFFIC_LEVELS_SQL, False),
    (M.query_top_stations_tram, M.TOP_STATIONS_TRAM_SQL, True),
    (M.query_top_stations_bus, M.TOP_STATIONS_BUS_SQL, True),
    (M.query_top_stations_all, M.TOP_STATIONS_ALL_SQL, True),
    (M.query_peak_hours, M.PEAK_HOURS_SQL, True),
    (M.query_busiest_days, M.BUSIEST_DAYS_SQL, True),
    (M.query_top_payment_by_day, M.TOP_PAYMENT_BY_DAY_SQL, False),
    (M.query_top_zones, M.TOP_ZONES_SQL, False),
    (M.query_passenger_share, M.PASSENGER_SHARE_SQL, False),
    (M.query_tip_percentage, M.TIP_PERCENTAGE_SQL, False),
    (M.query_average_distance, M.AVERAGE_DISTANCE_SQL, False),
    (M.query_fare_mean_median, M.FARE_MEAN_MEDIAN_SQL, False),
    (M.query_disputes_by_day, M.DISPUTES_BY_DAY_SQL, False),
    (R.query_order_ship_delays, R.ORDER_SHIP_DELAYS_SQL, False),
    (M.query_station_headways, M.STATION_HEADWAYS_SQL, False),
    (M.query_trip_anomalies, M.TRIP_ANOMALIES_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, query, sql, ordered):
    folder = os.path.join(data_root, folder_name)
    assert_same(query(spark, folder), folder, sql, ordered=ordered)


def test_orders_by_ship_date_descending_keeps_missing_last(spark, sf001):
    rows = R.query_orders_by_ship_date(spark, sf001, descending=True).collect()
    dates = [r.ship_date for r in rows]
    known = [d for d in dates if d is not None]
    assert known == sorted(known, reverse=True)
    assert all(d is None for d in dates[len(known):])


def test_top_k_is_head_of_full_sort(spark, sf001):
    full = R.query_customers_by_profit(spark, sf001).collect()
    for k in (1, 3, 10, 10 ** 6):
        assert R.query_top_k_customers_by_profit(spark, sf001, k).collect() == full[:k]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_fare_quartiles_within_rank_error(spark, data_root, folder_name):
    sf001 = os.path.join(data_root, folder_name)
    row = M.query_fare_median_approx(spark, sf001).collect()[0]
    fares = sorted(v for (v,) in sql_rows(sf001, "SELECT fare_amount FROM taxi_trips"))
    n = len(fares)
    for frac, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        assert value in fares
        lo = fares.index(value)
        hi = n - 1 - fares[::-1].index(value)
        target = frac * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n + 1
    mean = norm_rows(sql_rows(sf001, "SELECT avg(fare_amount)::DOUBLE FROM taxi_trips"))[0][0]
    assert abs(row.mean_fare - mean) < 1e-9


def test_traffic_levels_thresholds(spark):
    import datetime as dt
    rows = [(i, dt.date(2025, 11, 3), " Nord", "1", "Tram" if i < 5 else "bus", "08:00:00")
            for i in range(17)]
    df = spark.createDataFrame(rows, "departure_id long, service_day date, station string, "
                                     "route string, mode string, departure_time string")
    out = M.station_traffic_levels(df).collect()
    assert [(r.station, r.n_tram, r.n_bus, r.tram_level, r.bus_level) for r in out] == \
        [("NORD", 5, 12, "moyen", "fort")]


def test_top_stations_count_trams_and_buses_only(spark):
    # made-up departures, one of them by ferry and one with an unreadable time
    rows = [("Port", "ferry", "08:00:00"), ("Port", " Tram", "08:10:00"), ("Gare", "bus", "x"), ("Gare", "tram", "25:00:00")]
    df = spark.createDataFrame(rows, "station string, mode string, departure_time string").selectExpr(
        "*", "'1' AS route", "date'2025-11-03' AS service_day")
    assert [tuple(r) for r in M.top_stations(df).collect()] == [("GARE", 2), ("PORT", 1)]
    assert {r.hour for r in M.normalized_departures(df).collect()} == {8, 25, None}
