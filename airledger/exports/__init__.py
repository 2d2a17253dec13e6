"""Batch jobs that write ``aircraft.json`` documents."""
