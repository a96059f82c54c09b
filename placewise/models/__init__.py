"""Prediction, recommendation and scoring models."""
