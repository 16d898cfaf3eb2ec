"""Departure reports: delay counts, delay rates on rainy days, coverage grids and delay filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.parsing import date_from_parts, parse_iso_date
from sparkwright.operators import profile
from sparkwright.operators.quantiles import exact_quantiles
from sparkwright.session import read_table


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def _delay_counts() -> list:
    return [F.count("departure_delay").alias("total_flights"),
            F.count_if(F.col("departure_delay") > 0).alias("num_delayed")]


def airport_delay_counts(spark: SparkSession, root: str, airport: str = "KVX", day: str = "2023-05-13") -> DataFrame:
    """Flights with a known delay and delayed flights per airline, for one airport and day."""
    rows = flights(spark, root).where((F.col("departure_airport") == airport) & (F.col("date") == day))
    return rows.groupBy("airline").agg(*_delay_counts())


def rainy_day_delay_rate(spark: SparkSession, root: str, airport: str = "KVX", station: int = 990001,
                         missing_code: float = 99.99) -> DataFrame:
    """Delayed share per airline at ``airport`` on days its weather station recorded rain.

    Rainy days are reduced to distinct dates first (a semi-join), so repeated
    weather rows never multiply flights.
    """
    w = read_table(spark, root, "weather_days").where(
        (F.col("station_number") == station) & (F.col("total_precipitation") > 0)
        & (F.col("total_precipitation") != missing_code))
    rainy = w.select(date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("day")).where(F.col("day").isNotNull()).distinct()
    f = flights(spark, root).where(F.col("departure_airport") == airport).withColumn("day", parse_iso_date(F.col("date")))
    rows = f.join(rainy, "day", "left_semi")
    out = rows.groupBy("airline").agg(*_delay_counts())
    return out.select("airline", "num_delayed", "total_flights",
                      F.try_divide(F.col("num_delayed").cast("double"), F.col("total_flights").cast("double")).alias("frac_delayed"))


def flights_airline_airport_grid(spark: SparkSession, root: str) -> DataFrame:
    """Flights for every (airline, departure airport) combination, 0 where none.

    The airport list is one sorted array computed as a scalar subquery and
    exploded per airline: the output is the grid itself, so it grows with
    airlines times airports, never with the number of flights.
    """
    f = flights(spark, root)
    counts = f.groupBy("airline", "departure_airport").agg(F.count("*").alias("n_flights"))
    airports = f.where(F.col("departure_airport").isNotNull()).agg(
        F.sort_array(F.collect_set("departure_airport"))).scalar()
    grid = (f.where(F.col("airline").isNotNull()).select("airline").distinct()
            .select("airline", F.explode(airports).alias("departure_airport")))
    return grid.join(counts, ["airline", "departure_airport"], "left").select(
        "airline", "departure_airport", F.coalesce("n_flights", F.lit(0).cast("bigint")).alias("n_flights"))


def flight_delay_median_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every flight with unknown (null or NaN) delays replaced by the column's exact median."""
    f = flights(spark, root)
    melted = f.select(F.explode(F.array(
        F.struct(F.lit("departure_delay").alias("c"), F.col("departure_delay").alias("x")),
        F.struct(F.lit("arrival_delay").alias("c"), F.col("arrival_delay").alias("x")),
    )).alias("m")).select("m.*")
    med = exact_quantiles(melted, "x", [0.5], ["c"])
    dep = med.where(F.col("c") == "departure_delay").select("q0").scalar()
    arr = med.where(F.col("c") == "arrival_delay").select("q0").scalar()

    def fill(name: str, m):
        x = F.col(name)
        return F.when(x.isNull() | F.isnan(x), m).otherwise(x).alias(name)

    return f.select("airline", "flight_number", "date", "departure_airport", "arrival_airport",
                    fill("departure_delay", dep), fill("arrival_delay", arr))


def null_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """The numeric columns of flights that hold nulls (or NaN), described."""
    f = flights(spark, root)
    return profile.null_profile(f, profile.numeric_columns(f))


AIRPORT_DELAY_COUNTS_SQL = """
SELECT airline, COUNT(departure_delay) AS total_flights, COUNT(*) FILTER (WHERE departure_delay > 0) AS num_delayed
FROM flights WHERE departure_airport = 'KVX' AND date = '2023-05-13' GROUP BY airline
"""

RAINY_DAY_DELAY_RATE_SQL = """
WITH rainy AS (SELECT DISTINCT make_date(year, month, day) AS d FROM weather_days
               WHERE station_number = 990001 AND total_precipitation > 0 AND total_precipitation <> 99.99),
f AS (SELECT * FROM flights WHERE departure_airport = 'KVX' AND regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        AND try_strptime(date, '%Y-%m-%d')::DATE IN (SELECT d FROM rainy))
SELECT airline, COUNT(*) FILTER (WHERE departure_delay > 0) AS num_delayed, COUNT(departure_delay) AS total_flights,
       CASE WHEN COUNT(departure_delay) > 0 THEN COUNT(*) FILTER (WHERE departure_delay > 0) / COUNT(departure_delay) END AS frac_delayed
FROM f GROUP BY airline
"""

FLIGHTS_AIRLINE_AIRPORT_GRID_SQL = """
WITH a AS (SELECT DISTINCT airline FROM flights WHERE airline IS NOT NULL),
p AS (SELECT DISTINCT departure_airport FROM flights WHERE departure_airport IS NOT NULL),
c AS (SELECT airline, departure_airport, COUNT(*) n FROM flights GROUP BY ALL)
SELECT a.airline, p.departure_airport, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_flights
FROM a CROSS JOIN p LEFT JOIN c ON c.airline = a.airline AND c.departure_airport = p.departure_airport
"""

FLIGHT_DELAY_MEDIAN_FILL_SQL = """
WITH m AS (SELECT quantile_cont(departure_delay, 0.5) FILTER (WHERE NOT isnan(departure_delay)) AS dm,
                  quantile_cont(arrival_delay, 0.5) FILTER (WHERE NOT isnan(arrival_delay)) AS am FROM flights)
SELECT airline, flight_number, date, departure_airport, arrival_airport,
       CASE WHEN departure_delay IS NULL OR isnan(departure_delay) THEN m.dm ELSE departure_delay END AS departure_delay,
       CASE WHEN arrival_delay IS NULL OR isnan(arrival_delay) THEN m.am ELSE arrival_delay END AS arrival_delay
FROM flights, m
"""

NULL_COLUMN_PROFILE_SQL = """
WITH m AS (
  SELECT 'flight_number' AS column_name, CAST(flight_number AS DOUBLE) AS x FROM flights UNION ALL
  SELECT 'departure_delay', CASE WHEN NOT isnan(departure_delay) THEN departure_delay END FROM flights UNION ALL
  SELECT 'arrival_delay', CASE WHEN NOT isnan(arrival_delay) THEN arrival_delay END FROM flights)
SELECT column_name, COUNT(*) - COUNT(x) AS n_null, COUNT(x) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS std,
       MIN(x) AS min, MAX(x) AS max
FROM m GROUP BY column_name HAVING COUNT(*) - COUNT(x) > 0
"""
