"""cartwheel: a Spark warehouse for a real-time shop.

Raw click logs and database change feeds become cleaned detail facts,
dimension tables, windowed traffic and sales summaries and user profile
labels.  Every job is a DataFrame plan, so the same operators run in batch
over landed tables and on Structured Streaming over live feeds.
"""

__version__ = "0.1.0"
