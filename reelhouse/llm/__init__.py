"""Preparing text corpora for language-model training: filtering,
deduplication, decontamination, privacy and secret scans, sharding and
packing. Nothing else in the library depends on this subpackage."""
