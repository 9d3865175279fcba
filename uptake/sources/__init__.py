"""Declared schemas, readers and writers for the rulemaking tables."""
