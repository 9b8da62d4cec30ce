"""Restaurant loyalty: spend, visits, favourites, membership and points."""
