"""Operators for preparing language-model training data, as Spark jobs.

* ``toxicity``, ``site_quality``, ``quality_rules`` -- score and filter documents.
* ``line_dedup``, ``near_dedup``                    -- remove repeated lines and near copies.
* ``decontamination``                               -- find benchmark passages in documents.
* ``bpe``, ``token_counts``, ``chat``               -- encode, count and format text.
* ``url_filter``                                    -- decide which pages to keep by address.
* ``jobs``                                          -- one entry per job over a folder of tables.
"""
