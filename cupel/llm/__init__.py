"""Operators that turn raw text into training data for language models.

They take documents with a ``bigint`` column ``doc_id`` and a string column ``text``, or pages with
``page_id``, ``url`` and ``html``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
