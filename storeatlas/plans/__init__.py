"""Orchestration of the pipeline steps into runnable jobs."""
