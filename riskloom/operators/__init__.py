"""Reusable DataFrame operators: rollups, layers, profiling, preparation, models, evaluation, explanations."""
