"""Operators that prepare a text corpus for language model training.

- ``language``: language identification with unigram models marginalized over all segmentations
- ``repetition``: quality filters based on the characters in repeated n-grams and lines
- ``credentials``: secret detection using known formats and characters-per-token ratios
- ``pii``: PII detection using candidate spans classified by boosted trees
- ``licenses``: licence detection using automata compiled from marked-up templates
- ``simhash``: near-duplicate detection using tiled fingerprint comparison
- ``decontamination``: benchmark contamination detection using MinHash containment search
- ``mixing``: resampling of sources to target weights using Poisson replication
- ``sharding``: shard assignment using jump consistent hashing, with contiguous slots
- ``warc_writer``, ``warc_reader``: WARC I/O, including revisit and segmented records
- ``queries``: jobs that run each operator on an input table directory

Operators that add columns preserve all other columns. An input column with the same name as an
output column is overwritten; no other names are reserved. The rest of the library does not depend
on this package.
"""
