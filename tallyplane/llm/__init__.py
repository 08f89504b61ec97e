"""Operators that prepare text for training language models.

=================  ================================================================================
``warc``           Indexed web archives, written with revisit records and read by byte range
``html_text``      Main-text extraction from web pages
``quality_rules``  Heuristic quality filters based on text statistics
``quality_model``  A quality classifier that aggregates evidence by host and path
``language``       Language identification
``licenses``       License notice detection
``jaccard_join``   Near-duplicate detection using word n-grams
``fingerprints``   Span comparison and fingerprints from prefix hashes
``bpe``            Byte-level BPE encoding and decoding
``packing``        Packing of tokenized documents into training sequences
=================  ================================================================================

``queries`` applies these operators to a directory of tables. The rest of the library does not
import this subpackage.
"""
