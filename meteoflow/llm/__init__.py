"""Preparation of text for training language models, as Spark jobs.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a data folder.
"""
