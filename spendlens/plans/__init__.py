"""Reusable DataFrame plans that stay distributed under heavy key skew."""
