"""Geospatial transformations for map features and geolocated cases."""
