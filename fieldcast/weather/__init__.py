"""Transformations of station readings: zones, features, audits and training sets."""
