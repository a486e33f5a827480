"""Models trained on telemetry: clustering, forecasting, classification and template mining."""
