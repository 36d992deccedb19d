"""acerto: receivables portfolio reconciliation on Spark.

A creditor's snapshot of receivables is compared with the collection
agency's ledger. Both sides are cleaned and keyed, bad rows are
quarantined with their reasons, and the engine works out which items to
load (intake), close (settlement) or hand back (returns), routes them by
legal status or campaign, builds debtor contact lists and audits its own
results. Everything is a composition of DataFrame functions on Spark's
built-in expressions, joins, aggregates and windows.
"""

__version__ = "0.1.0"
