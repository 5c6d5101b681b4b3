"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` table (doc_id, text, ...):
personal data, language-model scores, near and exact duplicates, secrets,
quality rules and samples, language, mixing of sources, and benchmark
leakage. Nothing outside this package uses it.
"""

import sys

from pyspark import cloudpickle

# Executors need no installed copy: functions of this package travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
