"""Models built on the stage tables: unit classification, forecasting and segmentation."""
