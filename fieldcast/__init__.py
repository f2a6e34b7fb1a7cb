"""Station weather and crop-yield analytics on Spark."""
