"""Readers of the input tables and the stores that later stages restart from."""
