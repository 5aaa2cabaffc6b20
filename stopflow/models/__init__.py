"""Models trained on ridership counts: forecasting, imputation, clustering and matching."""
