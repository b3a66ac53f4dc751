"""Readers for the brokerage feeds, from extract file directories or staged Parquet tables."""
