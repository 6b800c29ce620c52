"""payscope: search and explain payment transactions with Spark.

The library turns a transaction table into text and vectors, keeps the vectors
in validated Parquet tables, finds each new transaction's nearest indexed
neighbours with a distributed exact (or approximate) join, and prompts a
pluggable language model to explain whether the transaction looks suspicious.
Every step is a DataFrame operation; models are small objects that load once
per Python worker.
"""

__version__ = "0.1.0"
