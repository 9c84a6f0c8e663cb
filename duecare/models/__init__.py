"""Predictive and statistical models trained on the programme's historical data."""
