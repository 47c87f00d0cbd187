"""Operators that prepare web documents for training language models: extraction, cleaning,
deduplication, decontamination, tokenising, scoring and sharding.

Each module holds one operator with its own interface; ``queries`` applies them to whole tables.
``words`` has the vectorised text helpers that they share, ``clusters`` the connected components."""
