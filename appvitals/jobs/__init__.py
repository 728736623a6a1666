"""Scheduled batch jobs. Each reads its inputs, runs a plan and writes the result."""
