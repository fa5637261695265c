"""Load, read and maintain the Data Vault."""
