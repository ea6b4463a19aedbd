"""Readers: the case tables, raw CSV uploads, and the shared work folder."""
