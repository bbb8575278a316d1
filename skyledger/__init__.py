"""skyledger: change-log and history analytics for an airline booking model on Spark.

The library decodes change-data-capture exports and delimited event logs into a
typed change log, folds that log into current state and version history, answers
booking analytics (occupancy, free seats, airport traffic), applies batches of
constraint-checked commands, generates seed data, and runs the live monitors
(change bursts, pre-departure updates) as Structured Streaming jobs.

Every operator is a function from DataFrames to DataFrames; nothing is collected
to the driver.
"""

__all__ = ["session", "schemas"]
