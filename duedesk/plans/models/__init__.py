"""Prediction and segmentation models. Each job publishes its result and its metrics on held-out data."""
