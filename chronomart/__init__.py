"""A historised data warehouse on Spark that loads full extracts into a Data Vault and publishes a star schema."""

__version__ = "0.1.0"
