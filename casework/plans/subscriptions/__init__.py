"""Subscriptions: plan journeys, churn, upgrades, billing and growth."""
