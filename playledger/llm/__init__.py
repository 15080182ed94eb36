"""Text corpus preparation for language model training.

``licenses``       detect licence notices using a positional index of their rare words
``language``       identify languages by words, backing off to character n-grams
``toxicity``       score categories of harmful text with a chain of linear classifiers
``exact``          remove exact duplicates using an extendible hash index
``simhash``        group near-duplicates using fingerprints and pivot distance tables
``embeddings``     group near-duplicates by embedding, using a subspace pigeonhole join
``mixing``         mix sources to target weights and distribute the result across shards
``pieces``         SentencePiece encoding by shared-prefix Viterbi, and decoding
``token_records``  store token ids as checksummed binary records with an offset index
``warc``           read and write web archives; ``derivatives`` extracts their metadata and text

Documents have an integer ``doc_id`` and a ``text`` column, plus ``lang`` or ``source`` where an
operator requires them. Null text is treated as empty, and texts are never truncated. An operator
that adds a column overwrites any existing column of that name. Other columns do not affect it.
"""

import sys

from pyspark import cloudpickle

# Serialize this subpackage's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
