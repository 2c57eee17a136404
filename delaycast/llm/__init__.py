"""Training-text preparation: filters, de-duplication, extraction, archives and tokenisation on Spark.

Every operator takes a DataFrame whose key and text columns are named by
arguments, reads only those columns, and returns the key with its results, so
further columns of the input can have any name.
"""
