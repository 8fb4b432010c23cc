"""Staging table readers, and atomic result writers that leave no partial output on failure."""
