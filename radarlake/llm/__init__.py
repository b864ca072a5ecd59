"""Operators that prepare text corpora for language-model training.

They work on tables of documents (doc_id, text, lang, source) and of web pages (page_id, url).
Nothing else in the library depends on this subpackage. Functions that run in Python workers are
shipped with the job, so workers need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
