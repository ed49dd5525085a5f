"""Readers and writers: the post schema (``schema``), JSON Lines (``jsonl``),
text files (``text``) and the partitioned post table (``table``)."""
