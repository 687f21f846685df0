"""Models trained on historical data. Each is persisted to the lake before use."""
