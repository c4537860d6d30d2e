"""Detects and redacts PII using only DataFrame functions, so no text leaves the JVM.

- ``candidates``: strict formats, high-recall patterns for overlapping candidates, and span features
- ``examples``: synthetic labelled examples for unannotated corpora
- ``model``: gradient-boosted trees with calibrated thresholds, stored as a SQL expression
- ``redaction``: operators that detect and redact PII in documents
"""
