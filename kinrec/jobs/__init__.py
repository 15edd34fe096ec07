"""Batch jobs that validate their input, compute a result and publish it to a store."""
