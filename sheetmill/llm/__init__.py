"""Operators that prepare text for training language models. Nothing else in the library depends on them.

========================  ==========================================================================
``toxicity``              Learn sentence-level toxicity from document labels and score documents
``url_filter``            Apply blocklist and allowlist rules and propagate blocks to URL aliases
``line_dedup``            Remove exact and near-duplicate lines, keeping one occurrence per group
``simhash_dedup``         Cluster documents by the Hamming distance of their SimHash fingerprints
``embedding_dedup``       Cluster embeddings whose cosine similarity meets a threshold
``fingerprints``          Compute text signatures that estimate weighted Jaccard similarity
``periodic_runs``         Detect and collapse consecutive repetitions within a text
``lexical_search``        Rank documents by BM25 for many queries, without an index
``bpe``                   Encode and decode with a byte-level BPE vocabulary
``token_counts``          Count tokens using a SentencePiece BPE vocabulary
``mixing``                Sample blocks of text from sources in given proportions
``packing``               Pack tokenized documents into fixed-capacity sequences
``chat``                  Drop conversations that are prefixes of longer ones and render the rest
========================  ==========================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
