"""District-level statistical models: index, segments, forecast, potential and anomalies."""
