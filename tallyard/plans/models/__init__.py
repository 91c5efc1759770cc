"""Statistical models: repair prices, indicator forecasts and client segments."""
