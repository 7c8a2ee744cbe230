"""Revenue time series and forecasts. All series are fitted in parallel in Spark."""
