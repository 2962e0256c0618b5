"""Jobs that turn a text corpus into training data.

Each module holds one operator over DataFrames: exact and near duplicates,
repeated passages, quality and toxicity filters, tokenising, packing, token
files, chat examples and WARC archives.
"""
