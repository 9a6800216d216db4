"""larder: an incremental food-delivery order warehouse built on Spark DataFrames.

Raw loyalty-outbox rows, exported order-system documents and courier REST feed items are
landed into staging tables, modelled as dimensions and facts (with versioned history where
names and prices change), and turned into daily restaurant settlements and monthly courier
ledgers in exact decimal arithmetic. Every job is a function from DataFrames to DataFrames,
so it runs the same in a batch, in a replay, or inside a Structured Streaming micro-batch.
"""

__version__ = "0.1.0"
