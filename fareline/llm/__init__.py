"""Operators that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames;
``fareline.llm.jobs`` applies them to the tables of a folder.
"""
