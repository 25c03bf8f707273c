"""Forecasts, classifications and clusterings that are learned from the history on the cluster."""
