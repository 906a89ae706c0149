"""Models fitted on the event log: rates, forecasts, segments, recommendations and budgets."""
