"""Text corpus preprocessing for language model training. Nothing else in Quayside depends on this package.

``html_text``        extracts the main text of web pages.
``licenses``         detects licence texts and notices.
``toxicity``         trains and applies a calibrated toxicity classifier.
``quality``          filters out documents that are outliers for their language and source.
``near_duplicates``  clusters near-duplicate documents by shingle similarity.
``repeats``          removes spans that already appear in an earlier document.
``bpe``              encodes and decodes with a byte-pair vocabulary.
``token_shards``     stores token ids in grammar-compressed shards with random access.
``packing``          packs documents into training sequences with little padding.
``neighbours``       runs exact nearest-neighbour search over embeddings.
``jobs``             applies each of the above to a directory of tables, as ``job(spark, data_dir)``.

A word is a run of characters other than ASCII whitespace. Null text is treated as empty.
"""
