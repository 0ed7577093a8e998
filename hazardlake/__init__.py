"""A lakehouse for natural hazards and maritime activity, built on Spark DataFrames.

`hazardlake.jobs` lists the available jobs; `python -m hazardlake` runs them from the command line.
"""

__version__ = "0.1.0"
