"""The star schema built on the vault: two dimensions, two fact tables and three reports."""
