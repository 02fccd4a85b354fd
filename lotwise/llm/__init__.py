"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` and a string `text`, and return it with their
results as additional columns. Unless an operator documents otherwise:

- each row is a separate document, so duplicate rows and duplicate ids each produce an output row;
- null text is treated as empty, and null ids sort last;
- other columns of any type pass through, but an output column overwrites one with the same name;
- texts are read in full, so task memory scales with the larger of one batch and the longest text;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
