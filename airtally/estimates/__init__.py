"""Sampling and sketches for approximate queries."""
