"""Taxi domain: schemas, quality rules and reports for trips and zones."""
