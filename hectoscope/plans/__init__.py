"""Batch jobs for the sales study.

Every job is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is the location
of the staging tables (see :mod:`hectoscope.sources.staging`). Jobs that write results also take an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
