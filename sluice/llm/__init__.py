"""Operators for preparing text corpora: deduplication, decontamination,
quality scoring, tokenisation, extraction, sharding and archives.

Each module holds one operator; ``queries`` applies them to whole tables.
"""
