"""Readers that turn Parquet tables, raw CSV and landed JSON into typed case rows."""
