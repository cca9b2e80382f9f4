"""Ingestion of raw log lines into typed tables, and feed health checks."""
