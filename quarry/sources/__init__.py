"""Readers that turn stored data into typed DataFrames."""
