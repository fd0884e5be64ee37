"""Bike-trip loads and the tables derived from them.

Trip counts are aggregated per station or bike before any join, so the joins
see one row per station (the dock list is a fixed-size table) however many
trips a hub station has.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.keyed import any_per_key
from starlane.operators.quality import check_foreign_key, check_has_rows, gate
from starlane.operators.segments import running_total, with_previous
from starlane.schemas import STATION, TRIP
from starlane.session import read_table, run_dir
from starlane.sources.readers import csv_scan
from starlane.sources.sinks import reload_table, replace_partitions, replace_table, reset_tables

TRAFFIC_COLUMNS = ["station_id", "station_name", "num_departures", "num_arrivals"]


def _ntz(text: str):
    return F.to_timestamp_ntz(F.lit(text))


def station_traffic_of(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per (station id, departure name).

    A station must have both; one with two departure names appears once per
    name with the same full counts.
    """
    dep = (trips.groupBy(F.col("from_station_id").alias("station_id"))
           .agg(F.count(F.lit(1)).alias("num_departures")))
    arr = (trips.groupBy(F.col("to_station_id").alias("station_id"))
           .agg(F.count(F.lit(1)).alias("num_arrivals")))
    names = trips.select(F.col("from_station_id").alias("station_id"),
                         F.col("from_station_name").alias("station_name")).distinct()
    return names.join(dep, "station_id").join(arr, "station_id").select(*TRAFFIC_COLUMNS)


def trips_ending_between(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Trips with ``start <= end_time < end`` (UTC wall-clock text)."""
    return trips.where((F.col("end_time") >= _ntz(start)) & (F.col("end_time") < _ntz(end)))


def older_riders_of(trips: DataFrame, cutoff: int = 1945) -> DataFrame:
    return trips.where((F.col("birthyear") > 0) & (F.col("birthyear") <= cutoff))


def younger_riders_of(trips: DataFrame, cutoff: int = 2000) -> DataFrame:
    return trips.where(F.col("birthyear") > cutoff)


def rider_extremes_of(trips: DataFrame) -> DataFrame:
    """Earliest birth year among older riders and latest among younger riders."""
    oldest = older_riders_of(trips).agg(F.min("birthyear").alias("birthyear")) \
        .select(F.lit("oldest").alias("cohort"), "birthyear")
    youngest = younger_riders_of(trips).agg(F.max("birthyear").alias("birthyear")) \
        .select(F.lit("youngest").alias("cohort"), "birthyear")
    return oldest.unionByName(youngest).where(F.col("birthyear").isNotNull())


def lifetime_rides_of(trips: DataFrame) -> DataFrame:
    return trips.groupBy("bikeid").agg(F.count(F.lit(1)).alias("rides"))


def city_station_counts_of(stations: DataFrame) -> DataFrame:
    return stations.groupBy("city").agg(F.count("city").alias("station_count"))


def group_facts(df: DataFrame, fact: str, by: str, *others: Column) -> DataFrame:
    """Per group: ``max_<fact>``, ``min_<fact>`` and ``average_<fact>`` (as double), and ``others``."""
    return df.groupBy(by).agg(*others, F.max(fact).alias(f"max_{fact}"), F.min(fact).alias(f"min_{fact}"),
                              F.avg(fact).cast("double").alias(f"average_{fact}"))


def station_orphans_of(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trip station references with no dock-list row, counted per column and id."""
    parts = [check_foreign_key(trips, c, stations, "id", c) for c in ("from_station_id", "to_station_id")]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("column_name", F.col("key_value").alias("station_id"), F.col("n_rows").alias("n_trips"))


def bike_relocations_of(trips: DataFrame, partitions: int | None = None) -> DataFrame:
    """Bikes taken from and brought to each station between rides.

    A bike was moved if a trip starts elsewhere than its previous trip (by
    start time, then trip id) ended.  Copies of a trip count once.
    """
    once = any_per_key(trips, ["trip_id"], ["bikeid", "start_time", "from_station_id", "to_station_id"])
    rides = with_previous(once, "bikeid", ["start_time", "trip_id"], ["to_station_id"], partitions=partitions)
    left = F.col("previous.to_station_id")
    moved = rides.where(F.col("previous").isNotNull() & (left != F.col("from_station_id")))
    ends = F.array(F.struct(left.alias("station_id"), F.lit(1).alias("taken")),
                   F.struct(F.col("from_station_id").alias("station_id"), F.lit(0).alias("taken")))
    return moved.select(F.inline(ends)).groupBy("station_id").agg(
        F.count_if(F.col("taken") == 1).alias("bikes_taken"), F.count_if(F.col("taken") == 0).alias("bikes_brought"))


def fleet_daily_peak_of(trips: DataFrame, partitions: int | None = None) -> DataFrame:
    """Trips under way on each date, and the first instant at which most of them were so at once.

    Departures and arrivals are summed per instant; their running total over
    all time, computed in ranges of time, is the number of trips under way.
    Every date also has its midnight, for trips that carry over.
    """
    once = any_per_key(trips, ["trip_id"], ["start_time", "end_time"]).where(F.col("end_time") > F.col("start_time"))
    last_day = F.to_date(F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND"))
    dates = once.select(F.explode(F.sequence(F.to_date("start_time"), last_day)).alias("trip_date"))
    touched = dates.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"))

    ends = F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")))
    midnights = touched.select(F.col("trip_date").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    changes = once.select(F.inline(ends)).unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    level = running_total(changes.withColumn("fleet", F.lit(0)), "fleet", ["at"], "change", "n", partitions)
    peaks = level.groupBy(F.to_date("at").alias("trip_date")).agg(
        F.max("n").alias("max_at_once"), F.min_by("at", F.struct(-F.col("n"), "at")).alias("peak_time"))
    return touched.join(peaks, "trip_date").select("trip_date", "trips", "max_at_once", "peak_time")


# --- jobs over delimited files -------------------------------------------------------------

def load_check_derive(spark: SparkSession, trips_csv: str, stations_csv: str, root: str) -> DataFrame:
    """Reload trips and stations from CSV, gate on both being non-empty, derive traffic.

    The tables are created fresh and empty, then each is loaded from its
    files (a malformed row fails the load).  Only if both hold rows is the
    ``station_traffic`` table replaced; it is returned as stored.
    """
    reset_tables(spark, {"trips": TRIP, "stations": STATION}, root)
    trips = replace_table(csv_scan(spark, trips_csv, TRIP, failfast=True), "trips", root)
    stations = replace_table(csv_scan(spark, stations_csv, STATION, failfast=True), "stations", root)
    gate(check_has_rows({"trips": trips, "stations": stations}), label="trip load")
    return replace_table(station_traffic_of(trips), "station_traffic", root)


def month_range(first: str, last: str) -> list[dict[str, int]]:
    """``{year, month}`` of every month from ``first`` to ``last`` (``YYYY-MM``, inclusive)."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append({"year": y, "month": m})
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_paths(template: str, first: str, last: str) -> list[str]:
    """Paths of the monthly slices ``first``..``last``, from a ``{year}``/``{month}`` template."""
    return [template.format(**ym) for ym in month_range(first, last)]


def monthly_backfill(spark: SparkSession, template: str, name: str, root: str,
                     first: str, last: str) -> DataFrame:
    """Load the monthly CSV slices of a range into table ``name``, partitioned by year and month.

    All slices are read in one scan and written as a new version; each month
    of the range is then pointed at its new folder, so rerunning a month or an
    overlapping range replaces those months and never duplicates rows.  The
    year and month come from each trip's start time.  Returns the table.
    """
    rows = csv_scan(spark, month_paths(template, first, last), TRIP, failfast=True)
    rows = rows.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    return replace_partitions(rows, name, root, ["year", "month"], month_range(first, last))


def add_monthly_facts(spark: SparkSession, template: str, year: int, month: int, root: str,
                      header_lines: int = 1, facts_table: str = "trip_facts") -> DataFrame:
    """Reload table ``trips`` with one month's file and add its ride facts per bike to ``facts_table``.

    ``template`` is the file's path with ``{year}`` and ``{month}``.  The table
    is emptied first; a malformed row or a file without trips fails the run
    before the facts change.  Running a month again replaces its facts.  Returns all facts.
    """
    trips = reload_table(spark, template, {"year": year, "month": month}, "trips", root, TRIP, skip_rows=header_lines)
    gate(check_has_rows({"trips": trips}), label=f"trips of {year}-{month:02}")
    facts = group_facts(trips, "tripduration", "bikeid", F.count(F.lit(1)).alias("rides"))
    first = dt.date(year, month, 1)
    columns = ["month", "bikeid", "rides", "max_tripduration", "min_tripduration", "average_tripduration"]
    rows = facts.withColumn("month", F.lit(first)).select(*columns)
    return replace_partitions(rows, facts_table, root, ["month"], [{"month": first}])


# --- registered queries over the input tables ---------------------------------------------------

def _trips(spark, sf_dir):
    return read_table(spark, sf_dir, "bike_trips")


def station_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    return replace_table(station_traffic_of(_trips(spark, sf_dir)), "station_traffic",
                         run_dir(spark, "station_traffic"))


def station_traffic_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    trips = trips_ending_between(_trips(spark, sf_dir), "2024-01-01 00:00:00", "2024-02-01 00:00:00")
    return station_traffic_of(trips)


def older_riders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return replace_table(older_riders_of(_trips(spark, sf_dir)), "older_riders",
                         run_dir(spark, "older_riders"))


def younger_riders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return replace_table(younger_riders_of(_trips(spark, sf_dir)), "younger_riders",
                         run_dir(spark, "younger_riders"))


def rider_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rider_extremes_of(_trips(spark, sf_dir))


def lifetime_rides(spark: SparkSession, sf_dir: str) -> DataFrame:
    return replace_table(lifetime_rides_of(_trips(spark, sf_dir)), "lifetime_rides",
                         run_dir(spark, "lifetime_rides"))


def fleet_daily_peak(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fleet_daily_peak_of(_trips(spark, sf_dir))


def bike_relocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bike_relocations_of(_trips(spark, sf_dir))


def city_station_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return replace_table(city_station_counts_of(read_table(spark, sf_dir, "bike_stations")),
                         "city_station_counts", run_dir(spark, "city_station_counts"))


def bike_duration_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return replace_table(group_facts(_trips(spark, sf_dir), "tripduration", "bikeid"),
                         "bike_duration_facts", run_dir(spark, "bike_duration_facts"))


def trip_station_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return station_orphans_of(_trips(spark, sf_dir), read_table(spark, sf_dir, "bike_stations"))


# --- the same results in DuckDB SQL ----------------------------------------------------------------

_TRAFFIC_SQL = """
WITH t AS ({src}),
dep AS (SELECT from_station_id AS station_id, COUNT(*) AS num_departures FROM t GROUP BY 1),
arr AS (SELECT to_station_id AS station_id, COUNT(*) AS num_arrivals FROM t GROUP BY 1),
names AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM t)
SELECT n.station_id, n.station_name, d.num_departures, a.num_arrivals
FROM names n JOIN dep d ON n.station_id = d.station_id JOIN arr a ON n.station_id = a.station_id
"""

STATION_TRAFFIC_SQL = _TRAFFIC_SQL.format(src="SELECT * FROM bike_trips")
STATION_TRAFFIC_WINDOW_SQL = _TRAFFIC_SQL.format(
    src="SELECT * FROM bike_trips WHERE end_time >= TIMESTAMP '2024-01-01 00:00:00' "
        "AND end_time < TIMESTAMP '2024-02-01 00:00:00'")
OLDER_RIDERS_SQL = "SELECT * FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945"
YOUNGER_RIDERS_SQL = "SELECT * FROM bike_trips WHERE birthyear > 2000"
RIDER_EXTREMES_SQL = """
SELECT * FROM (
  SELECT 'oldest' AS cohort, MIN(birthyear) AS birthyear FROM bike_trips
  WHERE birthyear > 0 AND birthyear <= 1945
  UNION ALL
  SELECT 'youngest', MAX(birthyear) FROM bike_trips WHERE birthyear > 2000)
WHERE birthyear IS NOT NULL
"""
LIFETIME_RIDES_SQL = "SELECT bikeid, COUNT(*) AS rides FROM bike_trips GROUP BY bikeid"
CITY_STATION_COUNTS_SQL = "SELECT city, COUNT(city) AS station_count FROM bike_stations GROUP BY city"
BIKE_DURATION_FACTS_SQL = """
SELECT bikeid, MAX(tripduration) AS max_tripduration, MIN(tripduration) AS min_tripduration,
       AVG(tripduration)::DOUBLE AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""
TRIP_STATION_ORPHANS_SQL = """
SELECT 'from_station_id' AS column_name, from_station_id AS station_id, COUNT(*) AS n_trips
FROM bike_trips WHERE from_station_id IS NOT NULL
  AND from_station_id NOT IN (SELECT id FROM bike_stations WHERE id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'to_station_id', to_station_id, COUNT(*)
FROM bike_trips WHERE to_station_id IS NOT NULL
  AND to_station_id NOT IN (SELECT id FROM bike_stations WHERE id IS NOT NULL)
GROUP BY 2
"""

BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
p AS (SELECT from_station_id, LAG(to_station_id) OVER (PARTITION BY bikeid ORDER BY start_time, trip_id) AS left_at FROM t),
m AS (SELECT * FROM p WHERE left_at <> from_station_id),
e AS (SELECT left_at AS station_id, 1 AS taken FROM m UNION ALL SELECT from_station_id, 0 FROM m)
SELECT station_id, COUNT(*) FILTER (taken = 1) AS bikes_taken, COUNT(*) FILTER (taken = 0) AS bikes_brought
FROM e GROUP BY station_id
"""

FLEET_DAILY_PEAK_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips WHERE end_time > start_time),
d AS (SELECT UNNEST(generate_series(start_time::DATE, (end_time - INTERVAL 1 MICROSECOND)::DATE, INTERVAL 1 DAY))::DATE
        AS trip_date FROM t),
n AS (SELECT trip_date, COUNT(*) AS trips FROM d GROUP BY 1),
c AS (SELECT start_time AS instant, 1 AS change FROM t UNION ALL SELECT end_time, -1 FROM t
      UNION ALL SELECT trip_date::TIMESTAMP, 0 FROM n),
l AS (SELECT instant, SUM(SUM(change)) OVER (ORDER BY instant)::BIGINT AS n FROM c GROUP BY instant),
p AS (SELECT instant::DATE AS trip_date, MAX(n) AS max_at_once FROM l GROUP BY 1)
SELECT trip_date, trips, max_at_once, (SELECT MIN(instant) FROM l WHERE instant::DATE = p.trip_date AND l.n = p.max_at_once) AS peak_time
FROM n JOIN p USING (trip_date)
"""
