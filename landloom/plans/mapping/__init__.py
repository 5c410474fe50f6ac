"""Spatial jobs for the harvest, road, parcel and boundary layers."""
