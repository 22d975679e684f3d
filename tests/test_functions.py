"""Calendar fields against dates formatted one by one."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarterhour.functions.calendar import calendar_fields


def test_calendar_texts_equal_formatted_dates(spark):
    days = spark.sql("""SELECT explode(sequence(DATE'2023-12-01', DATE'2025-01-31')) AS d UNION ALL
                        SELECT explode(array(DATE'0000-02-01', DATE'0999-12-31', DATE'9999-12-31', NULL))""")
    local = days.select(F.col("d").cast("timestamp_ntz").alias("local_time")).select("local_time", *calendar_fields())
    wrong = local.where("""NOT (month_name <=> date_format(local_time, 'MMM')
                           AND month_year <=> date_format(local_time, 'MM-yyyy'))""")
    assert wrong.collect() == []
