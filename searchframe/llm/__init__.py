"""Operations that prepare a text corpus for training language models.

Each module holds one operator with a general interface, and beside it a job taking
``(spark, data_dir)`` that applies the operator to a whole table of ``data_dir``.
"""
