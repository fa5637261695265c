"""Analytical marts beyond the standard star schema, built on the vault's history."""
