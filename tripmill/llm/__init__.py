"""Text preprocessing for language model training: deduplication, filtering, scoring and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. All of them treat
null text as empty and a null ID as a regular value. Extra columns are ignored or passed through
regardless of name, and empty input produces empty output. Each task holds a few hundred kilobytes of
text in memory at a time, or a single document if that is larger.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
