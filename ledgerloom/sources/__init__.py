"""Readers and writers: report files, rule files, staged tables, the table store and CSV output."""
