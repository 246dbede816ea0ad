"""Jobs that prepare a text corpus for training language models.

Each module holds one operator over a documents table (or token files, or
vectors). Operators take DataFrames and column names; the functions named
``*_query`` take ``(spark, data_dir)`` and run an operator with its production
parameters over a whole table.
"""
