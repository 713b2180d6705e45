"""Impressions and clicks matched to the ad requests that they followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.times import log_second, log_time_sql
from bidscope.operators.joins import repeat_rows

REQUEST, EVENTS = 1, (2, 3)


def attribute_events_to_requests(log: DataFrame) -> DataFrame:
    """Each impression and click with the latest request of its session that was not after it.

    One row per event: its session, kind and time, the request's time and the delay in
    seconds. An event without a readable time, or that no request explains, has no
    request time and no delay; requests without a readable time explain nothing.

    Equal rows are counted before they are dealt by session, and spread out again at the
    end. So a session id that a large share of the log reuses brings one task no more
    rows than the log has seconds, and requests of one second never multiply an event.
    """
    second = log_second(F.col("requestdate"))
    rows = log.where(F.col("requestmode").isin(REQUEST, *EVENTS)).select(
        "sessionid", "requestmode", second.alias("_second"), F.when(second.isNotNull(), F.col("requestdate")).alias("event_time")
    )
    timed = rows.where((F.col("requestmode") != REQUEST) | F.col("_second").isNotNull())
    counted = timed.groupBy(*timed.columns).agg(F.count(F.lit(1)).alias("_rows"))
    until_now = Window.partitionBy("sessionid").orderBy("_second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    request = F.max(F.when(F.col("requestmode") == REQUEST, F.struct("_second", "event_time"))).over(until_now)
    events = counted.withColumn("_request", request).where(F.col("requestmode") != REQUEST)
    return repeat_rows(events, "_rows").select(
        "sessionid",
        "requestmode",
        "event_time",
        F.col("_request.event_time").alias("request_time"),
        (F.col("_second") - F.col("_request._second")).alias("delay_seconds"),
    )


# DuckDB statement of the same matches, used to test them.
ATTRIBUTE_EVENTS_SQL = f"""
WITH timed AS (SELECT row_number() OVER () AS n, sessionid, requestmode, requestdate, {log_time_sql('requestdate')} AS t FROM ad_log)
SELECT e.sessionid, e.requestmode, any_value(CASE WHEN e.t IS NOT NULL THEN e.requestdate END) AS event_time,
       max(CASE WHEN r.t IS NOT NULL THEN r.requestdate END) AS request_time,
       date_diff('second', max(r.t), any_value(e.t)) AS delay_seconds
FROM timed e LEFT JOIN timed r ON r.sessionid = e.sessionid AND r.requestmode = 1 AND r.t <= e.t
WHERE e.requestmode IN (2, 3) GROUP BY e.n, e.sessionid, e.requestmode"""
