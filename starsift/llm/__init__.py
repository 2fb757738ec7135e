"""Operators that prepare a text corpus for training language models.

``secrets``          detects credentials by pattern matching and low compressibility
``sharding``         splits a corpus into shards of equal byte size
``language``         identifies languages by cross-parsing
``warc``             reads and writes WARC files, including revisit and segmented records
``quality``          learns threshold rules from labelled text statistics
``sentence_pieces``  encodes and decodes with a SentencePiece vocabulary
``jaccard``          finds near duplicates by Jaccard similarity of word shingles
``katz``             fits and applies a Katz backoff language model
``licenses``         matches licence templates
``decontamination``  detects and removes benchmark contamination

Documents are rows with a ``text`` column and, where required, an integer ``doc_id``. Operators that add
columns overwrite input columns of the same name and pass all others through unchanged.
For empty input, every operator returns an empty DataFrame with its usual schema.
Nothing else in the library imports this package.
"""
