"""Operators that prepare a text corpus for training language models.

``url_filter``       block and allow rules, propagated through redirects and canonical links
``html_text``        main text extraction from web pages
``language``         naive Bayes language identification
``secret_scan``      credential detection with a single combined automaton
``surrogates``       keyed pseudonymization of personal data
``simhash``          near-duplicate clustering with SimHash and pivot distance tables
``edit_embedding``   fingerprints whose Hamming distance approximates edit distance
``embedding_dedup``  near-duplicate vector clustering with small-world graphs
``byte_bpe``         byte-level BPE encoding and decoding
``packing``          packing of related documents into training sequences

Operators that add columns overwrite input columns with the same names and preserve all others.
Token ids are stored as binary values of little-endian unsigned 32-bit integers. The rest of the
library does not depend on this package.
"""
