"""Data access layer: table definitions, lake storage and raw records."""
