"""Operators the models compose: unnest, promote and pivot, first and last touch, and others."""
