"""Training corpus preparation: filtering, deduplication, scanning, tokenization and sharding.

The rest of the library does not depend on this subpackage.
"""
