"""Restartable batch jobs that keep the warehouse tables up to date."""
