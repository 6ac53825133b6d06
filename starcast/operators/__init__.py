"""Reusable DataFrame transformations for predicting ratings and evaluating the predictions."""
