"""Training-data preparation on Spark: filters, deduplication, mixing, formatting and sharding.

Each module holds one operator with a general interface, and the ready-made
query of ``(spark, data_folder)`` that applies it to a whole table.
"""
