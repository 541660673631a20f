"""Models for rate estimation, network analysis, forecasting, imputation and anomaly detection."""
