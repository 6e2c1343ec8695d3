"""Batch jobs that read inputs and update the warehouse tables."""
