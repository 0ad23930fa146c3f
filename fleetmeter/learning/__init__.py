"""Effect estimation, forecasting, prediction, clustering and recommendations."""
