"""Utilities for running jobs at cluster scale: reliable checkpoints, and skew-resistant joins and ranking."""
