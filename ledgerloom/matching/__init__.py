"""Strategies for reconciling amounts that the rules' join keys leave unmatched."""
