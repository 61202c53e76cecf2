"""Batch jobs that validate their input, run operators, and publish tables under an output directory."""
