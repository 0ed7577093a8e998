"""Batch jobs, organised by layer.

Each module has DataFrame transformations and entry points of the form
`job(spark, data_dir, ...)` that read the input tables from a directory. Jobs that write output take `lake_dir`.
"""
