"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Nothing else in the library imports this package. `queries` applies each operator to the input tables.

Per-document operators are column functions, so they require no shuffle. Offsets are zero-based code
point positions in the original text, and span ends are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
