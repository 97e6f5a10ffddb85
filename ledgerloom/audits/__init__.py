"""Audits that validate the reports and rules and explain differences between payments and settlements."""
