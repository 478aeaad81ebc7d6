"""Forecasting, regression and clustering models fitted to the observations."""
