"""Detect and redact PII with regex patterns and boosted trees, all evaluated as Spark SQL expressions."""

from turnout.llm.pii.detector import Detector, Learning, fit_detector
from turnout.llm.pii.examples import made_up_examples

__all__ = ["Detector", "Learning", "fit_detector", "made_up_examples"]
