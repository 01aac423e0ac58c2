"""Operators for preparing text corpora: deduplication, filtering, scanning,
tokenisation and packing.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to the tables of a folder. Python inside tasks works
on numpy arrays over Arrow batches; Spark partitions, shuffles and joins.
"""
