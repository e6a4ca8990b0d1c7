"""Training-data operators: text quality, deduplication, tokenisation, scoring,
mixing and web archives over large document tables.

Each module holds one operator and the ready-made job that applies it to a
folder of tables.  The rest of the library does not import this package.
"""
