"""Monthly ward report for hospital management: counts and times only, no patient data."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import MICROS_PER_DAY, utc_date
from tillroll.sources.tables import read_table

UNTIL = _dt.datetime(2024, 3, 31, tzinfo=_dt.timezone.utc)


def _month(ts: Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def _midnight(date: Column) -> Column:
    """Microseconds from 1970 to the date's beginning in UTC."""
    return F.unix_date(date).cast("bigint") * MICROS_PER_DAY


def ward_months(stays: DataFrame, until: _dt.datetime = UNTIL) -> DataFrame:
    """Admissions, discharges, patient-days and mean length of stay per ward and UTC month, as known at ``until``.

    Every row of ``stays`` (ward, admitted_at, discharged_at) counts.  Stays that begin at
    ``until`` or later, or end before they begin, are left out; those that end at ``until``
    or later are open.  A stay gives one row for each month it touches, and these are
    summed up before the shuffle.
    """
    cut = F.lit(until)
    known = stays.where((F.col("admitted_at") < cut) & (F.col("discharged_at").isNull() | (F.col("discharged_at") >= F.col("admitted_at"))))
    ended = F.when(F.col("discharged_at") < cut, F.col("discharged_at"))
    rows = known.select("ward", F.unix_micros("admitted_at").alias("begin"), F.unix_micros(F.coalesce(ended, cut)).alias("end"),
                        _month(F.col("admitted_at")).alias("first"), _month(ended).alias("last"),
                        _month(F.coalesce(ended, cut - F.expr("INTERVAL 1 microsecond"))).alias("until"))
    rows = rows.withColumn("month", F.explode(F.sequence("first", "until", F.expr("INTERVAL 1 month"))))
    inside = F.least("end", _midnight(F.add_months("month", 1))) - F.greatest("begin", _midnight(F.col("month")))
    left = F.col("last") == F.col("month")

    def days(micros: Column) -> Column:  # exact sums, whatever the order of rows
        return F.sum(micros.cast("decimal(20,0)")).cast("double") / MICROS_PER_DAY

    return rows.groupBy("month", "ward").agg(
        F.count_if(F.col("first") == F.col("month")).alias("admissions"), F.count_if(left).alias("discharges"),
        days(inside).alias("patient_days"), (days(F.when(left, F.col("end") - F.col("begin"))) / F.nullif(F.count_if(left), F.lit(0))).alias("avg_stay_days"))


def ward_monthly_report(spark: SparkSession, base: str, until: _dt.datetime = UNTIL) -> DataFrame:
    return ward_months(read_table(spark, base, "patient_profiles").select("ward", "admitted_at", "discharged_at"), until)


# SQL statement (DuckDB dialect) of the same report; the tests compare both.
WARD_MONTHS_SQL = """
WITH stays AS (SELECT ward, timezone('UTC', admitted_at) AS a, TIMESTAMP '2024-03-31' AS cut,
                      CASE WHEN timezone('UTC', discharged_at) < TIMESTAMP '2024-03-31' THEN timezone('UTC', discharged_at) END AS d
               FROM patient_profiles
               WHERE timezone('UTC', admitted_at) < TIMESTAMP '2024-03-31' AND (discharged_at IS NULL OR discharged_at >= admitted_at)),
months AS (SELECT *, unnest(generate_series(CAST(date_trunc('month', a) AS TIMESTAMP),
                     CAST(date_trunc('month', coalesce(d, cut - INTERVAL 1 microsecond)) AS TIMESTAMP), INTERVAL 1 month)) AS m FROM stays)
SELECT CAST(m AS DATE), ward, count(*) FILTER (date_trunc('month', a) = m), count(*) FILTER (date_trunc('month', d) = m),
       CAST(sum(epoch_us(least(coalesce(d, cut), m + INTERVAL 1 month)) - epoch_us(greatest(a, m))) AS DOUBLE) / 86400000000,
       CAST(sum(epoch_us(d) - epoch_us(a)) FILTER (date_trunc('month', d) = m) AS DOUBLE) / 86400000000
           / nullif(count(*) FILTER (date_trunc('month', d) = m), 0)
FROM months GROUP BY 1, 2
"""
