"""Readers of landed tables and parsers of landed payloads (JSON, RSS, HTML)."""
