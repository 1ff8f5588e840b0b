"""Clustering, classification and hyperparameter tuning."""
