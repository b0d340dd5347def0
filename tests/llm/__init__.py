"""Tests for the training data operators. All texts, URLs and ratings that they generate are synthetic."""
