"""Estimators and their distributed training loops."""
