"""What is kept stays right as feeds change: loaded dates, the stored star and patients' current vital signs.

All rows are made up for these tests.
"""

import datetime as dt
import itertools
from decimal import Decimal
from tillroll.plans import warehouse as W
from tillroll.sources.tables import RETAIL_TXNS, VITAL_READINGS
from tillroll.streaming import vitals as live


def _feed(spark, path, sales, mode="overwrite"):
    rows = [(i, day, "Store", "Pune", "Soap", "Grocery", units, Decimal("2.50"), "C1") for i, day, units in sales]
    names = "transaction_id date store_name store_city product_name category units_sold unit_price customer_id".split()
    spark.createDataFrame(rows, RETAIL_TXNS if RETAIL_TXNS.names == names else names).coalesce(1).write.mode(mode).parquet(path)


def test_date_whose_sales_are_all_rejected_later_leaves_the_fact(spark, tmp_path):
    raw, out = str(tmp_path / "raw"), str(tmp_path / "out")

    def facts():
        return {r.transaction_id for r in spark.read.parquet(f"{out}/fact_by_date").collect()}

    _feed(spark, raw, [("T1", "2024-01-01", 1), ("T2", "2024-01-02", 2)])
    assert W.daily_fact_load_job(spark, raw, out) == 2 and facts() == {"T1", "T2"}
    _feed(spark, raw, [("T1", "2024-01-01", 1), ("T2", "2024-01-02", 0)])
    assert W.daily_fact_load_job(spark, raw, out) == 1 and facts() == {"T1"}
    assert W.daily_fact_load_job(spark, raw, out) == 0
    _feed(spark, raw, [("T1", "2024-01-01", 1), ("T2", "2024-01-02", 3)])
    assert W.daily_fact_load_job(spark, raw, out) == 1 and facts() == {"T1", "T2"}


def test_stored_star_follows_the_feed(spark, tmp_path):
    base = str(tmp_path)
    spark.createDataFrame([("Pune", "Maharashtra", "West")], "city string, state string, region string").write.parquet(f"{base}/store_geo.parquet")
    _feed(spark, f"{base}/retail_txns.parquet", [("T1", "2024-01-01", 1)])
    first = W.stored_star(spark, base)["fact_sales"]
    assert first.count() == 1
    assert W.stored_star(spark, base)["fact_sales"].inputFiles() == first.inputFiles()
    _feed(spark, f"{base}/retail_txns.parquet", [("T2", "2024-02-01", 1)], mode="append")
    assert W.stored_star(spark, base)["fact_sales"].count() == 2


def test_current_vital_signs_with_late_and_repeated_readings(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

    def arrive(minute, *readings):
        rows = [(i, patient, "d", metric, "u", value, start + dt.timedelta(minutes=at), start + dt.timedelta(minutes=minute))
                for i, patient, metric, value, at in readings]
        columns = "reading_id patient_id device_id metric unit value event_ts ingest_ts".split()
        frame = spark.createDataFrame(rows, "reading_id long, patient_id long, device_id string, metric string, unit string, value double, event_ts timestamp, ingest_ts timestamp")
        assert set(columns) == set(VITAL_READINGS.names)
        frame.select(*VITAL_READINGS.names).coalesce(1).write.mode("append").parquet(source)
        live.patient_state_stream(spark, source, sink, checkpoint)

    profiles = spark.createDataFrame([(1, 70, "F", "A", 21.5, ["asthma"])], "patient_id long, age int, sex string, ward string, bmi double, conditions array<string>")
    arrive(10, (1, 1, "heart_rate", 80.0, 9), (2, 1, "spo2", 97.0, 8), (3, 2, "spo2", -1.0, 9))
    arrive(20, (4, 1, "heart_rate", 60.0, 5), (5, 1, "spo2", -1.0, 19), (1, 1, "heart_rate", 99.0, 18))  # late, faulty, sent again
    arrive(30, (6, 2, "temp_c", 37.5, 2), (7, 1, "spo2", 95.0, 8))
    found = {r.patient_id: r for r in live.patient_state(spark, sink, profiles).collect()}
    assert (found[1].heart_rate, found[1].spo2, found[1].temp_c, found[1].age) == (80.0, 95.0, None, 70)
    assert (found[2].temp_c, found[2].spo2, found[2].ward) == (37.5, None, None) and len(found) == 2
