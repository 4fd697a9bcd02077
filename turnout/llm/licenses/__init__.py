"""Detect license notices with a paragraph classifier and verify its predictions by template matching."""

from turnout.llm.licenses.scanner import LicenseScanner
from turnout.llm.licenses.training import fit_license_scanner

__all__ = ["LicenseScanner", "fit_license_scanner"]
