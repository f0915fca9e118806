"""Text preprocessing for language model training. Nothing else in the library imports this package.

All operators follow the same conventions. Null text is treated as empty, texts are processed in
full, and empty input produces empty output. Ids may be missing or duplicated: each row is a
separate document. An operator that adds columns overwrites existing columns of the same name and
leaves all others unchanged.
"""
