"""Training-corpus operators: clean, deduplicate, measure, split and encode text tables.

Each module holds one operator with its own general interface; `jobs` applies them to the
standard tables (`documents`, `pages`, `benchmark`, `labels`, `conversations`) below a folder.
"""
