"""Operators that turn a web crawl into training data for language models.

``warc``, ``capture_index``        web archives and their globally sorted capture index
``url_filter``, ``link_graph``     URL filtering, backed by trust and distrust propagation over the link graph
``main_text``                      main content extraction using a conditional random field over page blocks
``languages``                      language identification and per-document language proportions
``digest_index``, ``simhash``      exact and near-duplicate detection
``decontamination``, ``postings``  benchmark decontamination using a positional inverted index
``secret_scan``, ``guess_cost``    credential detection and strength estimation
``licenses``                       per-file licence detection, declared or inherited
``packing``                        token sequence packing to minimize padding

Each operator reads only the columns it names, so other input columns never collide with its own.
"""
