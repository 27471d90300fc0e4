"""Ingestion of deliveries into the raw table: landing, registration, backfill, replay and validation."""
