"""Declared schemas of the raw inputs and of the stored star tables.

Reading with a declared schema skips inference (one pass less over the data)
and pins column types, so a year partition column reads back as the type it
was written with.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Activity log, one JSON object per line; keys as logged.
LOG_EVENT = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

# The activity log with the name of the daily file each row came in.
LOG_EVENT_WITH_FILE = T.StructType(LOG_EVENT.fields + [T.StructField("log_file", T.StringType())])

# Daily activity CSV: the JSON log's columns without userAgent, in log order.
LOG_EVENT_CSV = T.StructType([f for f in LOG_EVENT.fields if f.name != "userAgent"])

# Song catalog, one JSON record per song.
SONG = T.StructType([
    T.StructField("num_songs", T.LongType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.LongType()),
])

TRIP = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("bikeid", T.IntegerType()),
    T.StructField("tripduration", T.DecimalType(16, 2)),
    T.StructField("from_station_id", T.LongType()),
    T.StructField("from_station_name", T.StringType()),
    T.StructField("to_station_id", T.LongType()),
    T.StructField("to_station_name", T.StringType()),
    T.StructField("usertype", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthyear", T.IntegerType()),
])

STATION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("dpcapacity", T.IntegerType()),
    T.StructField("online_date", T.TimestampNTZType()),
])

PAYMENT = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("staff_id", T.IntegerType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("payment_date", T.TimestampNTZType()),
])

# Star-benchmark tables as delimited files.
SSB_LINEORDER = T.StructType([
    T.StructField("lo_orderkey", T.LongType()),
    T.StructField("lo_linenumber", T.IntegerType()),
    T.StructField("lo_custkey", T.LongType()),
    T.StructField("lo_partkey", T.LongType()),
    T.StructField("lo_suppkey", T.LongType()),
    T.StructField("lo_orderdate", T.DateType()),
    T.StructField("lo_orderpriority", T.StringType()),
    T.StructField("lo_quantity", T.DoubleType()),
    T.StructField("lo_extendedprice", T.DoubleType()),
    T.StructField("lo_discount", T.DoubleType()),
    T.StructField("lo_tax", T.DoubleType()),
    T.StructField("lo_ordertotalprice", T.DoubleType()),
])
SSB_PART = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_name", T.StringType()),
    T.StructField("p_brand", T.StringType()),
    T.StructField("p_type", T.StringType()),
    T.StructField("p_size", T.IntegerType()),
    T.StructField("p_retailprice", T.DoubleType()),
])
SSB_SUPPLIER = T.StructType([
    T.StructField("s_suppkey", T.LongType()),
    T.StructField("s_name", T.StringType()),
    T.StructField("s_nationkey", T.IntegerType()),
    T.StructField("s_acctbal", T.DoubleType()),
])
SSB_CUSTOMER = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DoubleType()),
    T.StructField("c_mktsegment", T.StringType()),
])
SSB_DWDATE = T.StructType([
    T.StructField("d_datekey", T.IntegerType()),
    T.StructField("d_date", T.DateType()),
    T.StructField("d_year", T.IntegerType()),
    T.StructField("d_month", T.IntegerType()),
    T.StructField("d_daynuminmonth", T.IntegerType()),
    T.StructField("d_dayofweek", T.StringType()),
])
