"""Inputs: source tables by name, landed CSV files and the generated calendar."""
