"""Generic DataFrame operators with no weather- or crop-specific logic."""
