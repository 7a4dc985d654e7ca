"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Most take *fields*: the long-format table with one row per value (``id1``, ``session_id``, ``meta_key``,
``meta_value``). Rows with the same ``id1`` are duplicates and are counted once.
"""
