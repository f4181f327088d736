"""Settlement and audit jobs for a stored-value fare-card scheme, built on Spark DataFrames.

Cards pay at terminals, terminals belong to merchants, and one paying organisation credits
every merchant through a daily fixed-width bank file. The package ingests the terminal feed
exactly once, attributes transactions to merchants, pays merchants whose pending total is
above a minimum (carrying small balances to month end), replays date ranges in one job,
renders the bank file and reports, and flags cards whose balances do not chain.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
