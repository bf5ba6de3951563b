"""Batch jobs: read the inputs, apply the operators and publish the results."""
