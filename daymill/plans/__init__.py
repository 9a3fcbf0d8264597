"""Utilities for choosing execution strategies and inspecting Spark query plans."""
