"""Transit timetable and taxi trip analyses.

``departures``: one row per scheduled departure at a stop.  Stations are
compared trimmed and upper-cased, modes trimmed and lower-cased.  The hour of a
departure is the integer hour of its 'HH:MM:SS' time, which runs past 23 for
after-midnight trips that belong to the same service day.

``taxi_trips``: one row per trip.  Every row counts, repeats and pickups outside
the month included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.operators.relational import top_k, top_k_per_group
from carrel.sources.tables import load_table

FAIBLE, MOYEN, FORT = "faible", "moyen", "fort"


# --------------------------------------------------------------------------- transit

def normalized_departures(departures: DataFrame) -> DataFrame:
    """Departures with ``station`` trimmed and upper-cased, ``mode`` trimmed and
    lower-cased, and ``hour``, the integer hour of ``departure_time``."""
    return departures.select(
        F.upper(F.trim("station")).alias("station"),
        F.lower(F.trim("mode")).alias("mode"),
        "route", "service_day",
        F.split(F.col("departure_time"), ":").getItem(0).try_cast("int").alias("hour"))


def _mode_counts() -> list[Column]:
    return [F.count_if(F.col("mode") == "tram").cast("bigint").alias("n_tram"),
            F.count_if(F.col("mode") == "bus").cast("bigint").alias("n_bus")]


def station_hourly_service(departures: DataFrame, station: str = "PLACE CENTRALE") -> DataFrame:
    """Vehicles per (mode, route, hour) at one station over all service days."""
    wanted = station.strip().upper()
    return (normalized_departures(departures)
            .where(F.col("station") == wanted)
            .groupBy("mode", "route", "hour")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_vehicles")))


def station_daily_service(departures: DataFrame) -> DataFrame:
    """Tram and bus departures per station and service day."""
    return (normalized_departures(departures)
            .groupBy("station", "service_day")
            .agg(*_mode_counts()))


def traffic_level(count: Column, low: int, high: int) -> Column:
    """'faible' at most ``low``, 'fort' at least ``high``, else 'moyen'."""
    return (F.when(count <= low, F.lit(FAIBLE))
             .when(count >= high, F.lit(FORT))
             .otherwise(F.lit(MOYEN)))


def station_traffic_levels(departures: DataFrame, low: int = 4, high: int = 12) -> DataFrame:
    """Tram and bus counts and traffic levels per station, service day and hour."""
    counts = (normalized_departures(departures)
              .groupBy("station", "service_day", "hour")
              .agg(*_mode_counts()))
    return counts.select("*", traffic_level(F.col("n_tram"), low, high).alias("tram_level"),
                         traffic_level(F.col("n_bus"), low, high).alias("bus_level"))


def top_stations(departures: DataFrame, mode: str | None = None, k: int = 10) -> DataFrame:
    """The k stations with the most departures of ``mode`` ('tram', 'bus', or
    None for both), ties broken by station name."""
    d = normalized_departures(departures)
    d = d.where(F.col("mode").isin("tram", "bus") if mode is None else F.col("mode") == mode)
    counts = d.groupBy("station").agg(F.count(F.lit(1)).cast("bigint").alias("n_departures"))
    return top_k(counts, k, [F.col("n_departures").desc(), F.col("station").asc()])


def station_headways(departures: DataFrame) -> DataFrame:
    """Gaps between consecutive departures of a route at a station on a
    service day: departures, longest and mean gap in minutes (null with a
    single departure).  Exact repeated rows count once.  The window is
    partitioned by (station, route, service day): a group holds one route's
    departures at one stop on one day, bounded by the timetable (at most one
    departure per second of the day) however large the table grows."""
    from pyspark.sql import Window
    d = departures.dropDuplicates().select(
        F.upper(F.trim("station")).alias("station"), "route", "service_day", "departure_ts")
    w = Window.partitionBy("station", "route", "service_day").orderBy("departure_ts")
    previous = F.lag("departure_ts").over(w)
    gaps = d.withColumn("gap", F.timestamp_diff("SECOND", previous, F.col("departure_ts")) / 60.0)
    return (gaps.groupBy("station", "route", "service_day")
                .agg(F.count(F.lit(1)).cast("bigint").alias("n_departures"),
                     F.max("gap").cast("double").alias("max_gap_minutes"),
                     F.avg("gap").cast("double").alias("avg_gap_minutes")))


# --------------------------------------------------------------------------- taxi

def _day() -> Column:
    return F.to_date("pickup_ts").alias("day")


def peak_hours(trips: DataFrame) -> DataFrame:
    """Trips per pickup hour of day, busiest first."""
    return (trips.groupBy(F.hour("pickup_ts").alias("hour"))
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"))
                 .orderBy(F.col("n_trips").desc(), F.col("hour").asc()))


def busiest_days(trips: DataFrame, k: int = 3) -> DataFrame:
    """The k pickup days with the most trips."""
    per_day = trips.groupBy(_day()).agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"))
    return top_k(per_day, k, [F.col("n_trips").desc(), F.col("day").asc()])


def top_payment_by_day(trips: DataFrame) -> DataFrame:
    """The most used payment type of each day; the lowest code wins ties.

    Counting is a grouped aggregate per (day, type); the winner per day is the
    maximum of ``(count, -type)``, an aggregate with map-side combining, so a
    busy day never has to be gathered in one task."""
    counts = (trips.where(F.col("payment_type").isNotNull())
                   .groupBy(_day(), "payment_type")
                   .agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("day").agg(F.max(F.struct(F.col("n"), (-F.col("payment_type")).alias("neg"))).alias("b"))
    return best.select("day", (-F.col("b.neg")).cast("int").alias("payment_type"),
                       F.col("b.n").cast("bigint").alias("n_trips"))


def top_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested pickup zones and drop-off zones, ranked per role."""
    roles = trips.select(F.col("pu_location_id"), F.col("do_location_id")).unpivot(
        [], ["pu_location_id", "do_location_id"], "role", "zone")
    roles = roles.withColumn("role", F.when(F.col("role") == "pu_location_id", F.lit("pickup"))
                                      .otherwise(F.lit("dropoff")))
    counts = roles.groupBy("role", "zone").agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"))
    ranked = top_k_per_group(counts, ["role"], k, [F.col("n_trips").desc(), F.col("zone").asc()])
    return ranked.select("role", F.col("zone").cast("int").alias("zone"), "n_trips",
                         F.col("rank").cast("int").alias("rank"))


def passenger_share(trips: DataFrame) -> DataFrame:
    """Share of trips per passenger count (null is its own group).

    The total is a scalar subquery over the grouped counts (Spark reuses their
    shuffle), so the per-count rows are never gathered into one partition."""
    counts = trips.groupBy("passenger_count").agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"))
    total = counts.agg(F.sum("n_trips")).scalar()
    out = counts.select("passenger_count", "n_trips",
                        (F.col("n_trips").cast("double") / total.cast("double")).alias("share"))
    return out.withColumn("is_majority", F.col("share") > 0.5)


def tip_percentage(trips: DataFrame) -> DataFrame:
    """Exact total tips and fares, and tips as a percentage of fares."""
    sums = trips.agg(F.sum("tip_amount").cast("decimal(20,2)").alias("tips"),
                     F.sum("fare_amount").cast("decimal(20,2)").alias("fares"))
    pct = F.try_divide(F.col("tips").cast("double") * 100.0, F.col("fares").cast("double"))
    return sums.select("tips", "fares",
                       F.when(F.col("fares") == 0, F.lit(None).cast("double")).otherwise(pct).alias("tip_pct"))


def average_distance(trips: DataFrame) -> DataFrame:
    """Number of trips and mean trip distance in miles."""
    return trips.agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"),
                     F.avg("trip_distance").alias("avg_distance"))


def fare_mean_median(trips: DataFrame) -> DataFrame:
    """Exact mean and median fare.

    The median runs over the fare's distinct values with their frequencies: the
    group-by combines map-side and leaves one row per distinct amount in cents,
    a set bounded by the fare range, never by the number of trips."""
    per_value = trips.groupBy("fare_amount").agg(F.count(F.lit(1)).alias("n"))
    median = F.expr("percentile(CAST(fare_amount AS DOUBLE), 0.5, n)")
    mean = F.sum(F.col("fare_amount") * F.col("n")).cast("double") / F.sum("n").cast("double")
    return per_value.agg(mean.alias("mean_fare"), median.cast("double").alias("median_fare"))


def fare_median_approx(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (values present in the data, rank error about
    1/accuracy of n) and the exact mean fare, in one pass with a bounded sketch."""
    q = F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], accuracy)
    mean = F.sum("fare_amount").cast("double") / F.count(F.lit(1)).cast("double")
    out = trips.agg(q.alias("q"), mean.alias("mean_fare"))
    return out.select(F.col("q")[0].cast("decimal(10,2)").alias("q1"),
                      F.col("q")[1].cast("decimal(10,2)").alias("median"),
                      F.col("q")[2].cast("decimal(10,2)").alias("q3"), "mean_fare")


def disputes_by_day(trips: DataFrame) -> DataFrame:
    """Disputed trips (payment type 4) per pickup day, 0 on days without any."""
    return (trips.groupBy(_day())
                 .agg(F.count_if(F.col("payment_type") == 4).cast("bigint").alias("n_disputes")))


def trip_anomalies(trips: DataFrame) -> DataFrame:
    """Per pickup day: trips, and how many have a drop-off before the pickup,
    a zero distance, a negative fare, zero passengers or no passenger count."""
    return (trips.groupBy(_day())
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"),
                      F.count_if(F.col("dropoff_ts") < F.col("pickup_ts")).cast("bigint").alias("n_dropoff_before_pickup"),
                      F.count_if(F.col("trip_distance") == 0).cast("bigint").alias("n_zero_distance"),
                      F.count_if(F.col("fare_amount") < 0).cast("bigint").alias("n_negative_fare"),
                      F.count_if(F.col("passenger_count") == 0).cast("bigint").alias("n_zero_passengers"),
                      F.count_if(F.col("passenger_count").isNull()).cast("bigint").alias("n_unknown_passengers")))


# --------------------------------------------------------------------------- entry points

def _dep(spark, folder):
    return load_table(spark, folder, "departures")


def _trips(spark, folder):
    return load_table(spark, folder, "taxi_trips")


def query_station_hourly_service(spark, folder, station: str = "PLACE CENTRALE"):
    return station_hourly_service(_dep(spark, folder), station)


def query_station_daily_service(spark, folder):
    return station_daily_service(_dep(spark, folder))


def query_station_traffic_levels(spark, folder, low: int = 4, high: int = 12):
    return station_traffic_levels(_dep(spark, folder), low, high)


def query_top_stations_tram(spark, folder, k: int = 10):
    return top_stations(_dep(spark, folder), "tram", k)


def query_top_stations_bus(spark, folder, k: int = 10):
    return top_stations(_dep(spark, folder), "bus", k)


def query_top_stations_all(spark, folder, k: int = 10):
    return top_stations(_dep(spark, folder), None, k)


def query_station_headways(spark, folder):
    return station_headways(_dep(spark, folder))


def query_trip_anomalies(spark, folder):
    return trip_anomalies(_trips(spark, folder))


def query_peak_hours(spark, folder):
    return peak_hours(_trips(spark, folder))


def query_busiest_days(spark, folder, k: int = 3):
    return busiest_days(_trips(spark, folder), k)


def query_top_payment_by_day(spark, folder):
    return top_payment_by_day(_trips(spark, folder))


def query_top_zones(spark, folder, k: int = 10):
    return top_zones(_trips(spark, folder), k)


def query_passenger_share(spark, folder):
    return passenger_share(_trips(spark, folder))


def query_tip_percentage(spark, folder):
    return tip_percentage(_trips(spark, folder))


def query_average_distance(spark, folder):
    return average_distance(_trips(spark, folder))


def query_fare_mean_median(spark, folder):
    return fare_mean_median(_trips(spark, folder))


def query_fare_median_approx(spark, folder):
    return fare_median_approx(_trips(spark, folder))


def query_disputes_by_day(spark, folder):
    return disputes_by_day(_trips(spark, folder))


# --------------------------------------------------------------------------- reference SQL

_DEP = """
dep AS (
  SELECT upper(trim(station)) AS station, lower(trim(mode)) AS mode, route, service_day,
         CAST(split_part(departure_time, ':', 1) AS INTEGER) AS hour
  FROM departures)"""

STATION_HOURLY_SERVICE_SQL = f"""
WITH {_DEP}
SELECT mode, route, hour, CAST(count(*) AS BIGINT) AS n_vehicles
FROM dep WHERE station = 'PLACE CENTRALE' GROUP BY mode, route, hour
"""

STATION_DAILY_SERVICE_SQL = f"""
WITH {_DEP}
SELECT station, service_day, CAST(count(*) FILTER (WHERE mode = 'tram') AS BIGINT) AS n_tram,
       CAST(count(*) FILTER (WHERE mode = 'bus') AS BIGINT) AS n_bus
FROM dep GROUP BY station, service_day
"""

STATION_TRAFFIC_LEVELS_SQL = f"""
WITH {_DEP},
c AS (
  SELECT station, service_day, hour, CAST(count(*) FILTER (WHERE mode = 'tram') AS BIGINT) AS n_tram,
         CAST(count(*) FILTER (WHERE mode = 'bus') AS BIGINT) AS n_bus
  FROM dep GROUP BY station, service_day, hour)
SELECT *, CASE WHEN n_tram <= 4 THEN 'faible' WHEN n_tram >= 12 THEN 'fort' ELSE 'moyen' END AS tram_level,
          CASE WHEN n_bus <= 4 THEN 'faible' WHEN n_bus >= 12 THEN 'fort' ELSE 'moyen' END AS bus_level
FROM c
"""

_TOP_STATIONS = """
WITH {dep}
SELECT station, CAST(count(*) AS BIGINT) AS n_departures FROM dep {where}
GROUP BY station ORDER BY n_departures DESC, station LIMIT 10
"""

TOP_STATIONS_TRAM_SQL = _TOP_STATIONS.format(dep=_DEP, where="WHERE mode = 'tram'")
TOP_STATIONS_BUS_SQL = _TOP_STATIONS.format(dep=_DEP, where="WHERE mode = 'bus'")
TOP_STATIONS_ALL_SQL = _TOP_STATIONS.format(dep=_DEP, where="")

PEAK_HOURS_SQL = """
SELECT CAST(hour(pickup_ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_trips
FROM taxi_trips GROUP BY 1 ORDER BY n_trips DESC, hour
"""

BUSIEST_DAYS_SQL = """
SELECT CAST(pickup_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_trips
FROM taxi_trips GROUP BY 1 ORDER BY n_trips DESC, day LIMIT 3
"""

TOP_PAYMENT_BY_DAY_SQL = """
WITH c AS (
  SELECT CAST(pickup_ts AS DATE) AS day, payment_type, count(*) AS n
  FROM taxi_trips WHERE payment_type IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, payment_type) AS rn FROM c)
SELECT day, payment_type, CAST(n AS BIGINT) AS n_trips FROM r WHERE rn = 1
"""

TOP_ZONES_SQL = """
WITH c AS (
  SELECT 'pickup' AS role, pu_location_id AS zone, count(*) AS n FROM taxi_trips GROUP BY 2
  UNION ALL
  SELECT 'dropoff', do_location_id, count(*) FROM taxi_trips GROUP BY 2),
r AS (SELECT *, row_number() OVER (PARTITION BY role ORDER BY n DESC, zone) AS rk FROM c)
SELECT role, CAST(zone AS INTEGER) AS zone, CAST(n AS BIGINT) AS n_trips, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 10
"""

PASSENGER_SHARE_SQL = """
SELECT passenger_count, CAST(count(*) AS BIGINT) AS n_trips,
       count(*) / sum(count(*)) OVER () AS share,
       count(*) / sum(count(*)) OVER () > 0.5 AS is_majority
FROM taxi_trips GROUP BY passenger_count
"""

TIP_PERCENTAGE_SQL = """
SELECT CAST(sum(tip_amount) AS DECIMAL(20,2)) AS tips, CAST(sum(fare_amount) AS DECIMAL(20,2)) AS fares,
       CASE WHEN sum(fare_amount) = 0 THEN NULL
            ELSE 100.0 * CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) END AS tip_pct
FROM taxi_trips
"""

AVERAGE_DISTANCE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_trips, avg(trip_distance) AS avg_distance FROM taxi_trips
"""

FARE_MEAN_MEDIAN_SQL = """
SELECT CAST(avg(fare_amount) AS DOUBLE) AS mean_fare, CAST(median(CAST(fare_amount AS DOUBLE)) AS DOUBLE) AS median_fare
FROM taxi_trips
"""

DISPUTES_BY_DAY_SQL = """
SELECT CAST(pickup_ts AS DATE) AS day, CAST(count(*) FILTER (WHERE payment_type = 4) AS BIGINT) AS n_disputes
FROM taxi_trips GROUP BY 1
"""

STATION_HEADWAYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM departures),
g AS (
  SELECT upper(trim(station)) AS station, route, service_day,
         (epoch(departure_ts) - epoch(lag(departure_ts) OVER (
             PARTITION BY upper(trim(station)), route, service_day ORDER BY departure_ts))) / 60.0 AS gap
  FROM d)
SELECT station, route, service_day, CAST(count(*) AS BIGINT) AS n_departures,
       CAST(max(gap) AS DOUBLE) AS max_gap_minutes, CAST(avg(gap) AS DOUBLE) AS avg_gap_minutes
FROM g GROUP BY 1, 2, 3
"""

TRIP_ANOMALIES_SQL = """
SELECT CAST(pickup_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(*) FILTER (WHERE dropoff_ts < pickup_ts) AS BIGINT) AS n_dropoff_before_pickup,
       CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS n_zero_distance,
       CAST(count(*) FILTER (WHERE fare_amount < 0) AS BIGINT) AS n_negative_fare,
       CAST(count(*) FILTER (WHERE passenger_count = 0) AS BIGINT) AS n_zero_passengers,
       CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS n_unknown_passengers
FROM taxi_trips GROUP BY 1
"""
