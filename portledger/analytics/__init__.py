"""Analyses for the dashboard's trend, origin, actor and price views.

Unless documented otherwise, each function takes enriched lines.
"""
