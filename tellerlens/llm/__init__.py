"""Text corpus preparation for language model training.

- `archives`: reading and writing web pages as Zstandard WARC files
- `url_filter`, `main_text`: URL filtering and main content extraction
- `quality`: model-based quality filtering
- `simhash`: near-duplicate detection
- `decontamination`: detection of documents that contain benchmark items
- `pseudonyms`: keyed pseudonymization of personal numbers, dates and email addresses
- `mixing`: weighted sampling of text blocks across sources
- `perspectives`: conversion of dialogues to one chat transcript per participant
- `top_k`: exact nearest-neighbour search over embeddings
- `queries`: predefined queries that run these operators on a directory of Parquet tables

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
