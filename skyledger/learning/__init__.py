"""Models trained on the readings: forecasting, imputation, clustering and per-location fits."""
