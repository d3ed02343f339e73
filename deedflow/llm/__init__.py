"""Operators that turn raw text into training data for language models.

``quality``       document quality scoring with a quadratic discriminant
``language``      language identification
``simhash``       near-duplicate document clustering
``phrase_index``  phrase search and benchmark contamination detection
``pii``           PII span detection
``url_rules``     URL allowlists and blocklists
``mixing``        sampling sources to target weights
``chat``          training examples from conversations
``records``       token ids in checksummed binary files
``neighbors``     exact maximum inner product search

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
