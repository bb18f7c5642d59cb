"""Preparing document collections for language-model training, on Spark.

Every module holds one operation as ``DataFrame -> DataFrame`` functions and
can be used on its own; ``queries`` applies them to a folder of tables.
Where a step needs Python, Spark partitions the rows and streams Arrow
batches through vectorised numpy, so memory stays bounded by a batch.
"""
