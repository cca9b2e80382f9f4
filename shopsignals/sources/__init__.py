"""Schemas, line formats and readers for the shop's logs."""
