"""Jobs that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames, and a
report `name(spark, folder)` that applies it to a whole table of documents or
web pages with production settings.
"""
