"""Detect licence notices with a paragraph classifier and confirm them by template matching."""

from salesnest.llm.licenses.classifier import (
    LicenseModel,
    default_model,
    fit_license_model,
)
from salesnest.llm.licenses.scanning import scan_licenses

__all__ = ["LicenseModel", "default_model", "fit_license_model", "scan_licenses"]
