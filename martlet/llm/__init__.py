"""Operations that prepare text corpora for language-model training.

Every module holds one operation: a function over DataFrames with its own
parameters, and a query function ``(spark, data_dir)`` that applies it to a
whole table of the data folder.
"""
