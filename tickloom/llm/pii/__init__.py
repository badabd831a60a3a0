"""Detect and redact PII using only built-in Spark expressions.

Strict rules find high-confidence spans. High-recall generators produce additional candidates, gradient-boosted trees
score them on format and context features, and a calibrated threshold per PII type decides which are accepted.
"""
