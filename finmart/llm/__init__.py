"""Preparation of text corpora for language-model training, as Spark jobs.

URL filtering, near-duplicate joins, benchmark decontamination, language-model
scoring, chat formatting, source mixing, language identification, top-k vector
search, token-id output and token counts.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so a
# cluster needs no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
