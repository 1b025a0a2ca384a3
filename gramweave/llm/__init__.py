"""Operations for preparing text corpora: deduplication, tokenising, sharding, filtering, formatting."""
