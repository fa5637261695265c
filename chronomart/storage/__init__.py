"""Parquet storage with multi-table transactions, and scratch space on the cluster's shared storage."""
