"""casework: customer and commerce analytics as Spark DataFrame jobs.

Layers:

* ``sources``   – declared schemas, table readers and writers (with quarantine).
* ``functions`` – column expressions: dirty-text parsing, exact rounding, calendar helpers.
* ``operators`` – generic DataFrame operators: top-n, shares, interval lookups,
  runs, calendar spines, ordered string aggregation, item combinations, hierarchies.
* ``plans``     – the business analyses, one subpackage per domain
  (clickstream, delivery, subscriptions, ledger, weekly, retail, loyalty).
* ``streaming`` – incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
