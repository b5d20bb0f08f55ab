"""Preparation of text corpora for training language models.

One module per operation; each takes and returns DataFrames:
``language`` (spans and languages of texts), ``warc`` (web archives),
``mixing`` (source weights), ``fingerprints`` (SimHash), ``byte_model`` (text
likelihood), ``personal_data``, ``exact_dedup``, ``near_dedup``, ``packing`` and
``line_dedup``. ``jobs`` runs them over a folder of tables.
"""
