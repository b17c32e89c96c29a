"""Preparing text for language-model training: deduplication, decontamination, filters,
tokenised files, sharding and packing, each as a Spark job over a table of texts."""

from pyspark import cloudpickle

# Functions of this package that run in Python workers travel with the job, so executors need
# not have the library installed.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["llm"]))
