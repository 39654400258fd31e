"""Voice-assistant analytics on Spark.

The package models a voice assistant's accounts, devices, spoken commands,
skills and their links as typed Spark tables, and offers the business
queries, bulk loads with constraint checks, set-based mutations with
referential actions, change-audit logs and streaming jobs over them.

Every job is a plain function over DataFrames: Catalyst plans it, Spark
partitions and shuffles it, and nothing passes whole through the driver.
"""

__all__ = ["schema"]
