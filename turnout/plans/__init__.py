"""Operators composed into the stages and jobs of the reminder service."""
