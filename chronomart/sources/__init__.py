"""Schemas, readers, landing and record ingestion for the operational source tables."""
