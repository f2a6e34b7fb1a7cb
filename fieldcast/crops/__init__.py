"""Crop statistics transformations: exploratory analysis, yield classification and climate enrichment."""
