"""Clickstream: visits, funnels, campaigns and ad exposure from site events."""
