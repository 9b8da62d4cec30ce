"""Reference SQL kept beside each analysis.

Some analyses ship a plain SQL statement (``<query>.sql`` in the domain's
folder) that states the same result over the raw tables, for use as an
independent check with an embedded engine such as DuckDB. This module finds
them.
"""

from __future__ import annotations

from importlib import resources

DOMAINS = ("clickstream", "delivery", "subscriptions", "ledger", "weekly", "retail")


def reference_sql() -> dict[str, str]:
    """Map query name to its reference SQL text, over all domains."""
    out: dict[str, str] = {}
    for domain in DOMAINS:
        folder = resources.files(f"casework.plans.{domain}")
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
