"""Warehouse ingestion and monitoring jobs: replication, file loads, change data capture and audit reports."""
