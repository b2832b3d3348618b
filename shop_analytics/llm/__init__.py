"""Preparation of text data for training language models.

Every operator takes and returns DataFrames and treats all rows of its input;
queries over the stored tables are in :mod:`shop_analytics.llm.queries`.
"""
