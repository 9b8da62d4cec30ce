"""Weekly sales: cleaning a pre-aggregated feed, shares, gaps and before/after impact."""
