"""Operators that prepare documents for language-model training.

Every operator takes DataFrames and returns DataFrames; ``run_<operator>(spark, tables_dir)``
applies one to the tables of a folder. Models are fitted on a bounded sample of labelled rows
and shipped to the executors as small arrays; everything else runs over all rows.
"""
