"""DataFrame -> DataFrame building blocks.

Every operator is a plain function of built-in column expressions, so the
same code serves batch and streaming inputs wherever Spark allows it.
"""
