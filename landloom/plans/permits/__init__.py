"""Permit geolocation, data quality and reporting jobs."""
