"""Readers and writers for input tables, raw text exports, report files and stored tables."""
