"""Operators that clean and prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame;
``jobs`` applies them to the stored tables.  Text work runs inside Spark tasks
on Arrow batches, which ``textbatch`` turns into flat byte arrays.
"""
