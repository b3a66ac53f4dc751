"""The broker dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.keys import with_surrogate_keys
from tallyhouse.operators.relational import aggregate, with_columns
from tallyhouse.operators.versions import OPEN_END_DATE

BROKER_JOB_CODE = 314
IS_BROKER = f"job_code = {BROKER_JOB_CODE}"


def select_brokers(employees: DataFrame) -> DataFrame:
    """Filter employees to brokers and assign each a surrogate key."""
    brokers = employees.filter(IS_BROKER).withColumnRenamed("employee_id", "broker_id")
    return with_surrogate_keys(brokers, "sk_broker_id", ["broker_id"])


def build_brokers(employees: DataFrame, dates: DataFrame) -> DataFrame:
    """Build one version per broker, effective from the earliest calendar date because employee data has no history."""
    min_date = aggregate(dates, [], first_day="min(date_value)").scalar()
    return with_columns(
        select_brokers(employees), is_current="true", end_date=OPEN_END_DATE
    ).withColumn("effective_date", min_date)
