"""Prediction and clustering models trained on the bidding history."""
