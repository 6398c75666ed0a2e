"""Report pipelines, with one package per business domain.

In each package, `jobs` contains the entry points, which take a SparkSession and an input directory
and handle all I/O. The other modules contain DataFrame-to-DataFrame transformations.
"""
