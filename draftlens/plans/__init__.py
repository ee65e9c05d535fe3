"""Prebuilt pipelines over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Inputs are never modified. A pipeline that writes uses a new scratch store in the shared directory, so it
acts as a dry run of a job; ``draftlens.jobs`` and ``draftlens.streaming`` operate on a persistent store.
A pipeline that saves a model, a list or a table accepts ``save_to``, a new output directory.
Arrays in results are formatted as "|"-delimited strings.
"""
