"""Queries that parse the staged XML and fixed-width feeds into columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.actions import with_action_fields
from tallyhouse.sources.newswire import (
    parse_company_records,
    parse_financial_records,
    parse_security_records,
)
from tallyhouse.sources.staged import StagedFeeds


def customer_actions_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all fields of each XML action and format phone numbers. Missing fields are null; empty ones are ''."""
    return with_action_fields(
        StagedFeeds(spark, data_dir)["customer_actions"].select("action_no", "body")
    )


def company_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the company records in the FINWIRE feed."""
    return parse_company_records(StagedFeeds(spark, data_dir)["finwire_lines"])


def security_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the security records in the FINWIRE feed."""
    return parse_security_records(StagedFeeds(spark, data_dir)["finwire_lines"])


def financial_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quarterly financial records in the FINWIRE feed."""
    return parse_financial_records(StagedFeeds(spark, data_dir)["finwire_lines"])
