"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames with an id and a text column:
quality rules, line, substring and near-duplicate removal, decontamination,
toxicity scoring, personal data surrogates, sharding, chat formatting and
byte-pair encoding.  ``queries`` applies them to a folder of tables.
"""
