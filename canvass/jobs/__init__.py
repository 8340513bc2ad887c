"""Idempotent batch jobs that publish tables. Each can be rerun after a failure without duplicating or losing rows."""
